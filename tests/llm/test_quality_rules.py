import re
from collections import Counter
from math import log

import pytest

from barlake.llm import quality_rules
from barlake.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from tests.llm.made_up import (
    corpus,
    sort_rows_nulls_last,
    junk,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
    words_of,
)

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        *(len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or ""))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def ngrams(text):
    words = words_of(text)
    return [*words, *zip(words, [*words[1:], None]), *((word[-2:],) for word in words)]


@pytest.fixture(scope="module")
def model(labelled):
    docs, labels = labelled
    return LikelihoodRatio.fit(
        with_conflicting_columns(docs), labels.filter("quality = 1")
    )


def test_statistics_match_reference_including_edge_cases(spark, model):
    distinct_words = [f"w{n}" for n in range(50)]
    texts = [" ".join(distinct_words[:n]) for n in (1, 2, 3, 49, 50)]
    texts += [" ".join(distinct_words[:25] + ["x"] * n) for n in (25, 26)]
    texts += ["a a a", "a a a a", "a b a b a", "ab c d a bc d"]
    texts.append("a b c\na b c\n \n \na b c\r\n#*$ %&|<>!")
    rows = [*enumerate(texts), *make_edge_case_texts()]
    scored_df = apply_quality_rules(
        with_conflicting_columns(corpus(spark, rows)).repartition(2), model
    )
    scored_rows = scored_df.select("doc_id", *STATISTIC_COLUMNS, "kept").collect()
    assert sort_rows_nulls_last(
        row[:-1] for row in scored_rows
    ) == sort_rows_nulls_last((n, *compute_reference_statistics(t)) for n, t in rows)
    assert not any(row.kept for row in scored_rows if row.base_failed)


def test_repeat_counts_are_exact_when_all_hashes_collide(spark, model, monkeypatch):
    monkeypatch.setattr(
        quality_rules,
        "_chained",
        lambda word_hash, suffix_hash: word_hash.bitwiseAND(0),
    )
    texts = [prose(1, 300), "a b c x a b c", "a b x a b", "a a"]
    scored_rows = apply_quality_rules(
        corpus(spark, list(enumerate(texts))), model
    ).collect()
    assert all(
        row.n_repeat_words == compute_reference_statistics(row.text)[4]
        for row in scored_rows
    )


def test_likelihood_ratio_rejects_junk_that_passes_base_rules(spark, model):
    docs = corpus(spark, [(1, prose(500, 80)), (2, junk(501, 80))])
    scored_df = (
        apply_quality_rules(docs, model).sort("doc_id").select("base_failed", "kept")
    )
    assert scored_df.collect() == [(False, True), (False, False)]


def test_log_ratio_matches_smoothed_multinomial_reference(spark):
    texts = ["one two one two three", "one four", "five five five", None]
    docs = corpus(spark, list(enumerate(texts)))
    model = LikelihoodRatio.fit(docs, docs.filter("doc_id = 0"), smoothing=0.5)
    trusted_counts = Counter(ngrams(texts[0]))
    raw_counts = Counter(g for text in texts for g in ngrams(text))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    for row in apply_quality_rules(docs, model).collect():
        weights = [
            log((trusted_counts[g] + 0.5) / (raw_counts[g] * trusted_fraction + 0.5))
            for g in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(weights) / max(len(weights), 1), abs=1e-3
        )


def test_falls_back_to_base_rules_without_trusted_text(spark, labelled):
    empty_df = corpus(spark, [])
    assert not any(LikelihoodRatio.fit(labelled[0], empty_df).weights)
    assert (
        apply_quality_rules(empty_df, LikelihoodRatio.fit(empty_df, empty_df)).collect()
        == []
    )
