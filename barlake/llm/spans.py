"""Operations on spans (position ranges) within documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_overlaps(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans, keeping the first row and extending its ``end``.

    Spans have a ``start`` and an exclusive ``end``. Each ``group_cols`` group must lie within a
    single document.
    """
    window = Window.partitionBy(*group_cols).orderBy("start")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_max_ends = spans.withColumns(
        {
            "reached": F.max("end").over(preceding_rows),
            "last_end": F.max("end").over(all_rows),
        }
    )
    first_spans = with_max_ends.filter(
        F.isnull("reached") | (F.col("start") > F.col("reached"))
    )
    merged_end = F.coalesce(F.lead("reached").over(window), "last_end")
    return first_spans.withColumn("end", merged_end).drop("reached", "last_end")
