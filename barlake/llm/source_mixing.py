"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source first gets as many whole copies of itself as fit its target. The remainder is a sample of
fixed size, in which a document's inclusion probability is proportional to its words: documents
are ranked by random odds divided by inclusion odds, and the first so many are taken.

It is all built-in expressions. Texts are read once, for their sizes, and no source is ever ranked
by one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.llm.documents import (
    KEY,
    document_key,
    select_documents,
    text_or_empty,
    words,
)
from barlake.llm.running_totals import with_exclusive_prefix_sums
from barlake.llm.staging import stage

Weights = Mapping[str | None, float] | Sequence[float]

# No stripe of the ranking holds more than about one in 4 * 256 of a source's documents.
_STRIPES_PER_LOG_ODDS = 256
_EPSILON = 1e-15


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 42,
    tolerance: float = 0.002,
) -> DataFrame:
    """Decide how often the mix takes each document.

    The sources share ``scale`` times the words of the corpus. ``weights`` maps sources to weights
    (others get 0), or lists weights that repeat over the sources by code point, null last. No
    target exceeds ``max_copies`` times its source; the excess is shared among the others. Where
    the fixed-size sample would miss a target by more than ``tolerance`` of it, the cut moves along
    the ranking until it doesn't, to within half a document.

    Returns per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``inclusion`` (the probability of one more copy), ``copies``, ``taken`` (words) and KEY. Equal
    arguments give equal results, whatever the row order. A null source is a source, a null or
    empty text has size 0, and repeated rows and null ids are documents like any other. No rows
    give no rows. Other columns are ignored.
    """
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    source = F.col("source").cast("string")
    sizes = stage(
        docs.select("doc_id", *document_key("source"), source, size), "mix-sizes"
    )
    histogram = sizes.groupBy("source", "size").agg(F.count("*").alias("n_docs"))
    targets = _source_targets(histogram, weights, scale, max_copies)
    designs = stage(_sample_designs(histogram, targets), "mix-designs")

    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 12) + 0.5) / 2.0**52
    rows = _join_on_source(sizes, designs).withColumn(
        "inclusion", _inclusion_probability()
    )
    rows = rows.withColumn("ranking", _log_odds(draw) - _log_odds(F.col("inclusion")))
    ranked = with_exclusive_prefix_sums(
        rows,
        "source_number",
        ["ranking", *KEY],
        F.floor(F.col("ranking") * _STRIPES_PER_LOG_ODDS),
        {"docs_before": F.lit(1), "words_before": F.col("size")},
    )
    excess = F.col("words_before") + F.col("size") / 2 - F.col("remainder")
    slack = tolerance * F.col("target")
    in_sample = F.col("docs_before") < F.col("sample_size")
    sampled = (F.col("inclusion") > 0) & (
        excess <= F.when(in_sample, slack).otherwise(-slack)
    )
    copies = F.col("whole_copies") + sampled.cast("long")
    return ranked.select(
        *("doc_id", "source", "size", "source_size", "target", "inclusion"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        *KEY,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as its ``plan_mix`` result says."""
    return select_documents(docs, plan, "source")


def _source_targets(
    histogram: DataFrame, weights: Weights, scale: float, max_copies: int
) -> DataFrame:
    source_size = F.sum(F.col("size") * F.col("n_docs")).alias("source_size")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (
        histogram.groupBy("source").agg(source_size).withColumn("source_number", number)
    )
    sources = sources.withColumn("weight", _source_weight(weights)).withColumns(
        {
            "capacity": F.when(
                F.col("weight") > 0, max_copies * F.col("source_size")
            ).otherwise(0),
            "amount": scale * F.sum("source_size").over(Window.partitionBy()),
        }
    )
    target = F.least(F.col("capacity"), F.col("level") * F.col("weight")).cast("double")
    whole_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return _with_fill_level(sources, Window.partitionBy()).select(
        *("source", "source_number", "source_size"),
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * F.col("source_size")).alias("remainder"),
    )


def _sample_designs(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the probability per word (``level``) and sample size that fit its remainder."""
    n_words = F.col("n_docs") * F.col("size")
    classes = _join_on_source(histogram, targets).withColumns(
        {
            "capacity": n_words,
            "weight": n_words.cast("double") * F.col("size"),
            "amount": F.col("remainder"),
        }
    )
    levelled = _with_fill_level(classes, Window.partitionBy("source_number"))
    expected_docs = F.sum(
        (F.col("n_docs") * _inclusion_probability()).cast("decimal(28, 9)")
    )
    return levelled.groupBy(*targets.columns, "level").agg(
        F.round(expected_docs).cast("long").alias("sample_size")
    )


def _with_fill_level(rows: DataFrame, peers: WindowSpec) -> DataFrame:
    """Add the ``level`` at which min(capacity, level * weight) sums to ``amount`` over the peers.

    Guessing that all rows after some point of the order are full gives a level that is right or
    too low, so the highest guess is the answer.
    """
    headroom = F.try_divide("capacity", "weight")
    open_rows = peers.orderBy(headroom.desc()).rowsBetween(Window.unboundedPreceding, 0)
    in_full_rows = F.sum("capacity").over(peers) - F.sum("capacity").over(open_rows)
    guess = F.try_divide(
        F.col("amount") - in_full_rows, F.sum("weight").over(open_rows)
    )
    level = F.greatest(F.max("level").over(peers), F.lit(0.0))
    return rows.withColumn("level", guess).withColumn("level", level)


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero")
    table = F.array(*(F.lit(float(value)) for value in values))
    if not isinstance(weights, Mapping):
        return table[F.col("source_number") % len(values)]
    matches = F.array(*(F.col("source").eqNullSafe(F.lit(name)) for name in weights))
    return F.coalesce(
        F.get(table, F.array_position(matches, True).cast("int") - 1), F.lit(0.0)
    )


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    other = sources.withColumnRenamed("source", "its_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("its_source"))).drop(
        "its_source"
    )


def _inclusion_probability() -> Column:
    return F.least(F.lit(1.0), F.col("level") * F.col("size"))


def _log_odds(probability: Column) -> Column:
    bounded = F.greatest(F.lit(_EPSILON), F.least(probability, F.lit(1 - _EPSILON)))
    return F.log(bounded / (1 - bounded))
