"""Tests for the named queries and the corpus pipeline, using the sample tables."""

import hashlib
import zlib
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from barlake.llm import queries
from barlake.llm.staging import stage
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import (
    corpus,
    replace_every_nth_word,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_jaccard_join import (
    brute_force_similar_pairs,
    find_component_roots,
    shingles,
)
from tests.llm.test_maximal_repeats import brute_force_remove_repeats
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_quality_rules import compute_reference_statistics


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return str(Path(data_dir).with_name("sf0.001"))


@pytest.fixture(scope="module")
def texts(small_dir):
    docs_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    return docs_pdf.set_index("doc_id")["text"].sort_index()


def join_held_out_rows(result_df, data_dir, table, fold, n_folds):
    result_pdf = result_df.toPandas()
    expected = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in result_pdf["doc_id"]
    ]
    assert (
        result_pdf["held_out"].tolist() == expected
        and result_pdf["score"].between(0, 1).all()
    )
    return result_pdf[result_pdf["held_out"]].merge(
        pd.read_parquet(f"{data_dir}/{table}.parquet")
    )


def test_quality_and_language_accuracy_on_held_out_data(spark, data_dir):
    quality_pdf = join_held_out_rows(
        queries.quality_scores(spark, data_dir), data_dir, "labels", 2, 4
    )
    assert (quality_pdf["predicted"] == quality_pdf["quality"]).mean() > 0.95
    language_pdf = join_held_out_rows(
        queries.language_mixtures(spark, data_dir), data_dir, "documents", 0, 5
    )
    assert (language_pdf["lang_pred"] == language_pdf["lang"]).mean() > 0.98


def test_quality_rules_match_reference_statistics_and_labels(spark, data_dir):
    result_pdf = queries.quality_verdicts(spark, data_dir).toPandas()
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    for row in result_pdf.merge(docs_pdf).itertuples(index=False):
        assert row[1:7] == compute_reference_statistics(row.text)
    passed_pdf = result_pdf[~result_pdf["base_failed"]].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (passed_pdf["kept"] == passed_pdf["quality"]).all()


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, data_dir)


def test_pii_detection_matches_reference_patterns(spark, small_dir, texts):
    rows = collect_sorted_rows(queries.personal_data(spark, small_dir))
    for (_, *counts, digest, spans), text in zip(rows, texts, strict=True):
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert digest == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        assert counts == [
            ",".join(reference_spans).count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert set(reference_spans) <= set(spans.split(","))


def test_repeated_bytes_and_similar_documents_match_brute_force(
    spark, small_dir, texts
):
    assert collect_sorted_rows(queries.repeated_bytes(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_remove_repeats(
            list(texts.items()), 100
        )
    ]
    shingle_sets = [shingles(text, 4) for text in texts]
    roots = find_component_roots(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, 85)
    )
    assert collect_sorted_rows(
        queries.similar_documents(spark, small_dir).drop("kept")
    ) == list(zip(texts.index, map(len, shingle_sets), texts.index[roots]))


def test_removes_fifty_word_ngrams_seen_in_earlier_documents(spark, data_dir):
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    rows = queries.copied_passages(spark, data_dir).sort("doc_id").collect()
    seen_hashes = set()
    for row, words in zip(rows, map(words_of, docs_pdf["text"]), strict=True):
        ngram_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        removed_indices = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        assert all(
            {start, start + 49} <= removed_indices
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
        )
        assert row.n_removed == len(removed_indices) and all(
            source_id < row.doc_id for source_id in row.source_ids
        )
        seen_hashes.update(ngram_hashes)


def test_source_mix_and_packed_batches_cover_all_documents(
    spark, small_dir, texts, tokenizer
):
    mix_pdf = queries.source_mix(spark, small_dir).sort("doc_id").toPandas()
    assert mix_pdf["size"].tolist() == [len(words_of(text)) for text in texts]
    assert mix_pdf["taken"].sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum(), rel=0.02
    )
    token_counts = (
        queries.packed_batches(spark, small_dir)
        .toPandas()
        .groupby("doc_id")["n_tokens"]
        .sum()
    )
    assert token_counts.tolist() == list(map(len, map(tokenizer.encoder(), texts)))


def test_batch_digest_matches_hash_of_padded_tokens(spark, small_dir, texts, tokenizer):
    packed_df = queries.packed_batches(spark, small_dir)
    token_ids = texts.map(tokenizer.encoder())
    batches = {}
    for row in packed_df.sort("slot").collect():
        sequence = token_ids[row.doc_id][row.token_start :][: row.n_tokens]
        padded_sequence = [*map(int, sequence), *[tokenizer.end_token] * row.padding]
        batches.setdefault(row.batch_id, []).append(padded_sequence)
    expected_df = spark.createDataFrame(
        list(batches.items()), "batch_id long, ids array<array<int>>"
    )
    assert collect_sorted_rows(
        packed_df.select("batch_id", "batch_digest").distinct()
    ) == collect_sorted_rows(
        expected_df.selectExpr("batch_id", "xxhash64(ids) AS batch_digest")
    )


def test_each_stage_processes_previous_stage_output(spark, labelled, tmp_path):
    base_docs, labels = labelled
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    duplicate_rows = [
        (300, prose(200, 260).replace(" ", "  ", 5)),
        (301, replace_every_nth_word(prose(200, 260), 100)),
    ]
    web_rows = [(400 + n, prose(400 + n, 60), "aa", "web") for n in range(10)]
    docs = with_conflicting_columns(
        base_docs.union(
            corpus(spark, duplicate_rows + web_rows + make_edge_case_texts())
        )
    )
    ids_per_stage, expected_dtypes = [], docs.dtypes
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stage(stage_fn(spark, docs, str(tmp_path)), name)
        ids_per_stage.append([row.doc_id for row in docs.select("doc_id").collect()])
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = ids_per_stage
    assert {1, 200, 300, 301, 904} < set(filtered_ids) and not {0, 3, 901, 902} & set(
        filtered_ids
    )
    assert set(filtered_ids) - set(exact_dedup_ids) == {300} and (
        filtered_ids.count(907),
        exact_dedup_ids.count(907),
    ) == (2, 1)
    assert set(exact_dedup_ids) - set(near_dedup_ids) == {301}
    assert set(mixed_ids) < set(near_dedup_ids) and mixed_ids.count(400) == 2
    assert set(packed_ids) == set(mixed_ids) and packed_ids.count(400) == 2


def test_pipeline_handles_empty_tables(spark, labelled, tmp_path):
    for name, df in zip(("documents", "labels"), labelled):
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
