"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from barlake.llm.boosting import BoostedTrees
from barlake.llm.pii import SpanClassifier
from barlake.llm.pii_examples import generate_synthetic_examples
from tests.llm.made_up import corpus, make_edge_case_texts, with_conflicting_columns
from tests.made_up import make_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            13 <= len(digits) <= 19 and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
        )
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        if pii_type != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return SpanClassifier.fit(generate_synthetic_examples(spark))


def test_base_spans_match_reference_patterns_including_edge_cases(spark, model):
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        " ",
        "-",
        "+1",
        "(2)",
        "0",
        "0255",
        "256",
        "1.2.3",
        "\n",
    ]
    parts += ["4111 1111 1111 1111", "555 0100", "\U0001f600", "é"]
    rng = Random(1)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    texts += ["x" * 200_000 + "@y" + ".z" * 50_000, "+" + "1-" * 50_000]
    texts.append("é a@b.cd 10.0.0.1 " * 3000)
    rows = [*enumerate(texts), *make_edge_case_texts()]
    results = model.find(
        with_conflicting_columns(corpus(spark, rows).repartition(4))
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [span[:3] for span in row.spans if span.base] == find_reference_spans(
            row.text or ""
        )
        assert bool(row.spans) == (row.redacted != (row.text or ""))
    assert model.find(corpus(spark, [])).collect() == []


def test_classifier_redacts_pii_missed_by_patterns_without_false_positives(
    spark, model
):
    expected = {
        "é +1 (269) 555-0196 4111111111111111 then": "é [PHONE] [CARD] then",
        "write to jo [at] example [dot] com, please": "write to [EMAIL], please",
        "\U0001f600 call (415) 555-0134": "\U0001f600 call [PHONE]",
        "or host 2001:db8::1a2b:1": "or host [IP]",
        "a@example.org_b@example.org": "[EMAIL][EMAIL]",
    }
    non_pii_texts = [
        "on 2024-01-15 at 12:30:45",
        "order 415-555-0134",
        "ISBN 9780306406158",
    ]
    non_pii_texts += ["Version 2.0.", "look at example.com"]
    expected |= {text: text for text in non_pii_texts}
    redacted_df = model.find(corpus(spark, list(enumerate(expected))))
    assert dict(redacted_df.select("text", "redacted").collect()) == expected


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    held_out_df = generate_synthetic_examples(spark, 1000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = model.find(held_out_df).collect()
    predictions = [
        (s.probability, s[:3] in row.truth)
        for row in rows
        for s in row.spans
        if not s.base
    ]
    mean_probability, precision = np.mean(predictions, axis=0)
    recall = np.mean(
        [
            true_span in [s[:3] for s in row.spans]
            for row in rows
            for true_span in row.truth
        ]
    )
    assert precision > 0.95 and recall > 0.95
    assert mean_probability == pytest.approx(precision, abs=0.03)


def test_detection_plan_has_no_python_udfs_or_shuffles(spark, model, data_dir, capsys):
    model.find(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_fit_raises_without_candidate_spans(spark):
    with pytest.raises(ValueError, match="no candidate"):
        SpanClassifier.fit(generate_synthetic_examples(spark, 0))


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).integers(10, size=(300, 3))
    labels = (features[:, 0] > 3) != (features[:, 1] > 6)
    trees = BoostedTrees.fit(features, labels, n_trees=10)
    assert ((trees.margins(features) > 0) == labels).all()
    features_df = make_df(
        spark, "n int, x array<int>", list(enumerate(features.tolist()))
    )
    sql_margins = features_df.sort("n").selectExpr(trees.sql("x")).collect()
    assert [row[0] for row in sql_margins] == pytest.approx(trees.margins(features))
