"""Summary reports for corpus filtering and training batch preparation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.documents import text_or_empty


def funnel(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and bytes per source after each stage, to reveal over-filtered sources.

    ``corpora`` maps stage names, in pipeline order, to their documents. Returns ``position``,
    ``stage``, ``source``, ``n_rows`` and ``n_bytes`` (UTF-8). Duplicate rows are counted, null text
    counts as zero bytes, null sources form their own group, and sources with no rows are omitted.
    """
    sizes = (
        docs.select(
            F.lit(position).alias("position"),
            F.lit(name).alias("stage"),
            "source",
            F.octet_length(text_or_empty()).alias("n_bytes"),
        )
        for position, (name, docs) in enumerate(corpora.items())
    )
    by_source = reduce(DataFrame.union, sizes).groupBy("position", "stage", "source")
    return by_source.agg(
        F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )


def padding_by_bucket(plan: DataFrame) -> DataFrame:
    """Report padding overhead per ``bucket_length`` for a ``plan_batches`` result.

    Returns ``n_batches``, ``n_sequences``, ``n_tokens``, ``n_padding`` and ``padding_share``.
    """
    return plan.groupBy("bucket_length").agg(
        F.count_if(F.col("slot") == 0).alias("n_batches"),
        F.count("*").alias("n_sequences"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("padding").alias("n_padding"),
        (F.sum("padding") / F.sum("bucket_length")).alias("padding_share"),
    )
