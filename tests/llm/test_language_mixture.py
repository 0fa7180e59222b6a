import numpy as np
import pytest

from barlake.llm.language_mixture import LanguageModel, select_mixtures
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    SYLLABLES,
    corpus,
    sort_rows_nulls_last,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, prose(n, 200, lang), lang) for n in range(10) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_ROWS,
        *make_edge_case_texts(),
        (1, None, "aa"),
        (2, "123", "digits only"),
    ]
    return LanguageModel.fit(with_conflicting_columns(corpus(spark, rows)))


def test_identifies_languages_and_their_shares(spark, model):
    mixtures = [
        {"cc": 5},
        {"aa": 3000},
        {"bb": 70, "aa": 30},
        {"cc": 5000, "aa": 3000, "bb": 40},
    ]
    texts = [
        " ".join(prose(99, n, lang) for lang, n in reversed(mixture.items())).title()
        for mixture in mixtures
    ]
    predictions = (
        model.identify(corpus(spark, list(enumerate(texts)))).sort("doc_id").collect()
    )
    for row, mixture in zip(predictions, mixtures, strict=True):
        shares = np.array(list(mixture.values())) / sum(mixture.values())
        assert [component.lang for component in row.languages] == list(mixture)
        assert [component.share for component in row.languages] == pytest.approx(
            shares, abs=0.03
        )
        assert (row.lang_pred, row.score) == pytest.approx(
            tuple(row.languages[0]), abs=0.01
        )


def test_returns_one_prediction_per_edge_case_row_regardless_of_partitioning(
    spark, model
):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_texts()))
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            model.identify(docs.repartition(n)).select(
                "doc_id", "text", "lang_pred", "score"
            )
        )
        for n in (1, 16)
    )
    assert single_partition_rows == multi_partition_rows
    assert sort_rows_nulls_last(
        row[:2] for row in single_partition_rows
    ) == sort_rows_nulls_last(make_edge_case_texts())
    for _, text, lang, score in single_partition_rows:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_unseen_characters_score_equally_for_all_languages(spark, model):
    row = model.identify(corpus(spark, [(1, "漢")])).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageModel.fit(corpus(spark, []))
    assert model.identify(corpus(spark, [])).collect() == []
    assert model.identify(corpus(spark, [(1, "words")])).first()[-3:] == ("und", 0, [])


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(corpus(spark, TRAINING_ROWS), max_languages=2)


def test_shares_maximise_likelihood_and_high_penalty_prunes_a_language():
    log_scores = (
        np.random.default_rng(0).normal([[1], [0]], 3, (2, 200)).astype(np.float32)
    )
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = np.log(
        np.column_stack([grid, 1 - grid]) @ np.exp(log_scores)
    ).sum(axis=1)
    shares, _ = select_mixtures(log_scores, np.array([200]), penalty=1, n_steps=50)
    assert shares[0, 0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.002)
    assert select_mixtures(log_scores, np.array([200]), 1000, 50)[0].tolist() == [
        [1],
        [0],
    ]
