import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm.source_mixing import apply_mix, plan_mix
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    corpus,
    sort_rows_nulls_last,
    make_edge_case_texts,
    with_conflicting_columns,
    words_of,
)

# The first source holds most of the words, and the last so few that its target is capped.
SIZED_SOURCE_ROWS = [
    (1000 * source_index + n, "word " * (1 + n % 40), None, source)
    for source_index, (source, n_docs) in enumerate(
        {"B": 600, "a": 120, "é": 200, "z": 4}.items()
    )
    for n in range(n_docs)
]


def compute_reference_targets(sizes, weights, scale):
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        share = (scale * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if share * uncapped[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {name: share * weight for name, weight in uncapped.items()}
        capped |= over_cap


def test_mix_meets_capped_targets_within_tolerance_with_edge_case_rows(spark):
    rows = [*SIZED_SOURCE_ROWS, *make_edge_case_texts(), (1, "", None, "wordless")]
    docs_df = with_conflicting_columns(corpus(spark, rows))
    plan_df = plan_mix(docs_df, (3, 1, 2), scale=0.5)
    plan_rows = plan_df.collect()
    assert sort_rows_nulls_last(
        (row.doc_id, row.size) for row in plan_rows
    ) == sort_rows_nulls_last((row[0], len(words_of(row[1]))) for row in rows)
    weights = dict(zip(["B", "a", "wordless", "z", "é", None], (3, 1, 2, 3, 1, 2)))
    sizes = {
        name: sum(row.size for row in plan_rows if row.source == name)
        for name in weights
    }
    for name, target in compute_reference_targets(sizes, weights, 0.5).items():
        source_rows = [row for row in plan_rows if row.source == name]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[name], round(target, 6))
        }
        tolerance = 0.002 * target + max(row.size for row in source_rows) / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= tolerance
        assert {row.copies - target // max(sizes[name], 1) for row in source_rows} <= {
            0,
            1,
        }
    assert all(
        row.taken == row.copies * row.size and row.copies <= 2 for row in plan_rows
    )
    assert_same_rows(plan_mix(docs_df.repartition(7), (3, 1, 2), scale=0.5), plan_df)

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert sort_rows_nulls_last(
        (row.doc_id, len(words_of(row.text))) for row in mixed_df.collect()
    ) == sort_rows_nulls_last(
        (row.doc_id, row.size) for row in plan_rows for _ in range(row.copies)
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    text = F.repeat(F.lit("word "), F.lit([1, 2, 4, 40])[(F.col("id") % 4).cast("int")])
    docs_df = (
        spark.range(20_000)
        .select("id", text, F.lit("s"))
        .toDF("doc_id", "text", "source")
    )
    plan_pdf = plan_mix(docs_df, [1], scale=0.9, tolerance=1.0).toPandas()
    assert plan_pdf["copies"].sum() == round(plan_pdf["inclusion"].sum())
    assert (plan_pdf["inclusion"] * plan_pdf["size"]).sum() == pytest.approx(
        0.9 * plan_pdf["size"].sum()
    )
    means_by_size = plan_pdf.groupby("size")[["inclusion", "copies"]].mean()
    assert means_by_size["inclusion"].tolist() == pytest.approx(
        [*(2.3 / 21 * np.array([1, 2, 4])), 1]
    )
    assert means_by_size["copies"].tolist() == pytest.approx(
        means_by_size["inclusion"].tolist(), abs=0.02
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = corpus(spark, [*SIZED_SOURCE_ROWS, (9, "no source")])
    plan_df = plan_mix(docs_df, {"a": 1, None: 2, "absent": 5}, scale=3)
    copies = dict(plan_df.select("source", "copies").distinct().collect())
    assert copies == {"a": 2, None: 2, "B": 0, "é": 0, "z": 0}


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df, [1])).collect() == []
