import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm.calibration import Calibration, sigmoid
from barlake.llm.compression_quality import CompressionClassifier
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    corpus,
    sort_rows_nulls_last,
    junk,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)
from tests.made_up import make_df


@pytest.fixture(scope="module")
def model(labelled):
    return CompressionClassifier.fit(*labelled)


def test_scores_unseen_documents_on_full_text(spark, model):
    texts = [prose(500, 80), junk(501, 80), f"{prose(502, 2000)} {junk(503, 20_000)}"]
    scored_df = model.score(corpus(spark, list(enumerate(texts))))
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_scores_each_edge_case_row_once(spark, model):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_texts()))
    scored_rows = model.score(docs).select("doc_id", "text", "score").collect()
    assert sort_rows_nulls_last(row[:2] for row in scored_rows) == sort_rows_nulls_last(
        make_edge_case_texts()
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (not row.text)
        for row in scored_rows
    )
    assert len({row[1:] for row in scored_rows}) == len(
        {row.text for row in scored_rows}
    )
    assert model.score(corpus(spark, [])).collect() == []


def test_filtering_preserves_input_columns(labelled, model):
    docs = with_conflicting_columns(labelled[0])
    assert_same_rows(model.keep_good(docs), docs.filter("doc_id % 3 > 0"))


def test_training_ignores_row_order_and_invalid_or_duplicate_labels(
    spark, labelled, model
):
    docs, labels = labelled
    invalid_labels = make_df(
        spark, "doc_id long, quality int", [(None, 1), (1, None), (2, 7), (0, 1)]
    )
    shuffled_docs = with_conflicting_columns(
        docs.union(corpus(spark, make_edge_case_texts())).repartition(5)
    )
    assert (
        CompressionClassifier.fit(
            shuffled_docs, invalid_labels.union(labels).union(labels)
        )
        == model
    )


@pytest.mark.parametrize(
    ("wanted", "score"), [("false", 0.5), ("quality = 1", 161 / 162)]
)
def test_falls_back_to_prior_when_a_class_is_missing(labelled, wanted, score):
    docs, labels = labelled
    scored_df = CompressionClassifier.fit(docs, labels.filter(wanted)).score(docs)
    assert scored_df.agg(F.min("score"), F.max("score")).first() == pytest.approx(
        (score, score)
    )


def test_separates_classes_with_small_training_set(labelled):
    docs, labels = labelled
    scored_df = CompressionClassifier.fit(docs, labels.filter("doc_id < 7")).score(
        docs, threshold=0.5
    )
    assert scored_df.filter("(doc_id % 3 > 0) <> (predicted = 1)").isEmpty()


def test_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(0.1, 0.05, 20_000)
    calibration = Calibration.fit(
        margins, rng.random(len(margins)) < sigmoid(40 * margins - 3)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (40, -3), rel=0.05
    )
