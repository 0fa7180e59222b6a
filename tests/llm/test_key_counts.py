from collections import Counter
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlake.llm import key_counts
from barlake.llm.fingerprints import word_hashes
from tests.llm.made_up import corpus, prose


def word_counts(docs):
    return key_counts.describe_with_counts(
        docs,
        word_hashes,
        lambda text, lookup_counts: (lookup_counts(word_hashes(text)).tolist(),),
        "counts array<long>",
    )


@pytest.mark.parametrize("max_fan_out", [4096, 8, 4])
def test_returns_corpus_wide_key_counts_for_each_document(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(key_counts, "_BLOCK_BYTES", 1000)
    monkeypatch.setattr(key_counts, "_MAX_FAN_OUT", max_fan_out)
    texts = [prose(n, n % 50) for n in range(300)]
    counts_df = word_counts(corpus(spark, [*enumerate(texts), (7, texts[7])]))
    totals = Counter(" ".join(texts).split())
    assert counts_df.sort("doc_order").select("n_rows", "counts").collect() == [
        (1 + (n == 7), [totals[word] for word in text.split()])
        for n, text in enumerate(texts)
    ]


def test_hot_key_shard_has_bounded_fan_in(spark, monkeypatch):
    monkeypatch.setattr(key_counts, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(key_counts, "_MAX_FAN_OUT", 8)
    original_answer = key_counts._Hop.answer
    max_fan_in_per_hop = []

    def spy_answer(self, requests_df):
        max_fan_in_per_hop.append(
            max(n for _, n in requests_df.groupBy("range").count().collect())
        )
        return original_answer(self, requests_df)

    monkeypatch.setattr(key_counts._Hop, "answer", spy_answer)
    counts_df = word_counts(
        corpus(spark, [(n, f"everywhere once{n}") for n in range(400)])
    )
    assert [row.counts for row in counts_df.collect()] == [[400, 1]] * 400
    n_blocks, n_relays = max_fan_in_per_hop
    assert n_blocks > 100 and n_relays <= 2 * 8


@given(st.integers(1, 2**31))
def test_relay_fan_out_and_load_are_bounded_for_any_corpus_size(n_shards):
    hop = key_counts._Hop.first(n_shards)
    assert ceil(n_shards / hop.n_shards) <= hop.fan_out <= key_counts._MAX_FAN_OUT
    assert hop.fan_out * hop.n_shards / n_shards < 1.05
