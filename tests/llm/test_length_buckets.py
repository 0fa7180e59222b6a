import base64
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import tokens
from barlake.llm.length_buckets import fill_batches, optimal_boundaries, plan_batches
from barlake.llm.tokens import SPLIT_PATTERN
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    corpus,
    sort_rows_nulls_last,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.data(),
)
def test_optimal_boundaries_minimise_padding(histogram, data):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    n_buckets = data.draw(st.integers(1, len(histogram) + 1))
    actual = optimal_boundaries(histogram, n_buckets)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    assert len(actual) <= n_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*candidate, max_length]) for candidate in candidates
    )


def test_packs_every_token_exactly_once_within_token_budget(spark, tokenizer):
    rows = [
        *((n, prose(n, n)) for n in range(150)),
        *make_edge_case_texts(),
        (1, "<|endoftext|>"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    plan = plan_batches(docs, tokenizer, max_length=256, n_buckets=4, token_budget=1000)
    batches = fill_batches(docs, plan, tokenizer).sort("batch_id").collect()
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))

    packed = []
    batch_sizes_by_bucket = defaultdict(list)
    for batch in batches:
        batch_sizes_by_bucket[batch.bucket_length].append(len(batch.token_ids))
        for doc_id, n, ids in zip(
            batch.doc_ids, batch.lengths, batch.token_ids, strict=True
        ):
            assert ids[n:] == [tokenizer.end_token] * (batch.bucket_length - n)
            packed.append((doc_id, ids[:n]))
    assert len(batch_sizes_by_bucket) == 4
    for length, (*full_sizes, last_size) in batch_sizes_by_bucket.items():
        assert set(full_sizes) == {1000 // length} and last_size <= 1000 // length
    encode = tokenizer.encoder()
    encoded = [(doc_id, encode(text or "")) for doc_id, text in rows]
    assert sort_rows_nulls_last(packed) == sort_rows_nulls_last(
        (doc_id, ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    )
    assert_same_rows(plan_batches(docs.repartition(5), tokenizer, 256, 4, 1000), plan)


def test_tokenizes_before_shuffle_and_preserves_duplicate_rows(
    spark, tokenizer, explain
):
    docs = corpus(spark, [(1, prose(1, 40))] * 150)
    plan = plan_batches(docs, tokenizer, max_length=16, n_buckets=2, token_budget=64)
    batches = fill_batches(docs, plan, tokenizer)
    operators = re.findall(r"^\(\d+\) (\w+)", explain(batches), re.MULTILINE)
    assert operators.index("ArrowEvalPython") < operators.index("SortAggregate")
    n_tokens = sum(sum(batch.lengths) for batch in batches.collect())
    assert n_tokens == 150 * len(tokenizer.encoder()(prose(1, 40)))


def test_chunked_encoding_matches_full_text_encoding(tokenizer):
    entries = map(bytes.split, tokenizer.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = prose(1, 9000, "bb").replace("ö ", "ö's  \n\n ")
    assert tokenizer.encoder()(text) == [
        *reference.encode_ordinary(text),
        reference.n_vocab,
    ]
    long_run_text = "x" * 10_000 + " " * 10_000
    assert reference.decode(tokenizer.encoder()(long_run_text)[:-1]) == long_run_text


def test_deduplicated_batch_encoding_matches_per_text_encoding(tokenizer):
    encode = tokenizer.encoder()
    encode_batch = tokenizer.batch_encoder()
    whitespace = " \n\t\r\x0b\x85\xa0\u1680\u2003\u2028\u3000"
    parts = [*whitespace, *" \x1c\x00«“。é日\U0001f600a1.'s", " a"]

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(st.lists(st.sampled_from(parts), max_size=20).map("".join), min_size=1)
    )
    def assert_encodings_match(texts):
        assert encode_batch(pa.array(["skipped ", *texts])[1:]).to_pylist() == [
            *map(encode, texts)
        ]

    assert_encodings_match()


def test_token_ids_of_long_runs_are_independent_of_batching(tokenizer):
    encode_batch = tokenizer.batch_encoder()
    texts = [
        f"one  {'xy' * 5000} two",
        "",
        "é" * 9000,
        " two" + "\nline" * 3000,
        "a\t " * 3000,
    ]
    expected = [encode_batch(pa.array([text]))[0].as_py() for text in texts]
    assert encode_batch(pa.array(texts)).to_pylist() == expected
    assert encode_batch(pa.array(texts[::-1])).to_pylist() == expected[::-1]


def test_encodes_each_distinct_word_once_across_batch_slices(tokenizer, monkeypatch):
    texts = [prose(n % 5, 200) for n in range(50)]
    expected = [*map(tokenizer.encoder(), texts)]
    encoded_words = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def spy_encode(encoding, text):
        encoded_words.extend(re.findall(" ?[^ ]+", text))
        return original_encode(encoding, text)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", spy_encode)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1000)
    ids = tokenizer.batch_encoder()(pa.array(texts))
    assert ids.to_pylist() == expected and ids.num_chunks > 10
    assert len(encoded_words) == len(set(encoded_words)) > 0


def test_token_counts_match_encoded_lengths(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1000)
    count_tokens = tokenizer.batch_counter()
    encode_batch = tokenizer.batch_encoder()
    for texts in ([text or "" for _, text in make_edge_case_texts()], ["", ""], []):
        array = pa.array(texts, pa.string())
        assert count_tokens(array).to_pylist() == [
            *map(len, encode_batch(array).to_pylist())
        ]


def test_empty_input_returns_no_batches_and_budget_below_max_length_raises(
    spark, tokenizer
):
    docs = corpus(spark, [])
    assert fill_batches(docs, plan_batches(docs, tokenizer), tokenizer).collect() == []
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(docs, tokenizer, max_length=100, token_budget=99)
