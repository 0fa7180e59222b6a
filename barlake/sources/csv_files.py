"""CSV readers and writers that preserve text values and never silently drop records."""

import logging
import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.functions.csv_text import (
    has_unclosed_quote,
    join_quoted_lines,
    strip_carriage_return,
)
from barlake.operators.deliveries import parse_records
from barlake.sources.scratch import materialize
from barlake.sources.tables import FILES_PER_BATCH

logger = logging.getLogger(__name__)

# RFC 4180: quotes are doubled rather than backslash-escaped, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORDS_PER_BATCH = 4096
_SPLIT_KEY = ["file_name", "split"]


def scan_csv_records(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read all CSV records as ``file_name``, the parsed values, ``malformed`` and ``raw_line``.

    Empty strings become null, and a header that doesn't match the schema raises ``ValueError``.
    Files are split across tasks and parsed line by line. With ``multiline``, quoted values may
    contain line breaks: the affected splits are shuffled first so their records can be reassembled.
    Without it, lines with an unclosed quote are flagged as malformed.
    """
    text = spark.read.text(path, lineSep="\n")
    lines = _select_lines_with_metadata(text).withColumn(
        "position", F.monotonically_increasing_id()
    )
    line = F.col("line")
    is_header = line.rlike(
        r"\A" + ",".join(f'"?{re.escape(n)}"?' for n in schema.names) + r"\r?\z"
    )
    is_non_empty = ~line.isin("", "\r")

    def find_first_position(condition: Column) -> Column:
        return F.min(F.when((F.col("split") == 0) & condition, F.col("position")))

    file_checks = lines.groupBy("file_name").agg(
        find_first_position(is_header)
        .eqNullSafe(find_first_position(is_non_empty))
        .alias("conforms"),
        F.bool_or(has_unclosed_quote(line)).alias("has_breaks"),
    )
    bad_file_col = F.when(~F.col("conforms"), F.col("file_name"))
    bad_file, has_multiline = file_checks.agg(
        F.min(bad_file_col), F.bool_or("has_breaks")
    ).first()
    if bad_file:
        raise ValueError(f"The header does not conform to {schema.names} in {bad_file}")
    if multiline and has_multiline:
        split_groups = materialize(_find_multiline_split_groups(lines), "csv-splits")
        merged = _merge_multiline_records(
            lines.join(split_groups, _SPLIT_KEY), len(schema)
        )
        lines = (
            lines.join(split_groups, _SPLIT_KEY, "anti")
            .select(merged.columns)
            .union(merged)
        )
    records = lines.filter(is_non_empty & ~is_header).withColumn(
        "line", strip_carriage_return(line)
    )
    return parse_records(records, schema)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Return the parsed values from ``scan_csv_records``, failing on any malformed record.

    The error names the file. Validation takes an extra pass, as does inferring an omitted schema.
    """
    if schema is None:
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline)
        schema = reader.csv(path, inferSchema=True).schema
    value_cols = [f"value_{index}" for index in range(len(schema))]
    records = scan_csv_records(spark, path, schema, multiline)
    records = records.toDF("file_name", *value_cols, "malformed", "raw_line")
    if bad_record := records.filter("malformed").first():
        raise ValueError(
            f"Malformed record in {bad_record.file_name}: {bad_record.raw_line}"
        )
    return records.select(value_cols).toDF(*schema.names)


def stream_landed_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read ``<folder>/<feed>/*.csv`` as a stream of ``(file_name, split, line, feed)``.

    ``file_name`` is relative to ``folder``, so file names don't collide across feeds.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    path_cols = {
        "feed": F.split_part("file_name", F.lit("/"), F.lit(-2)),
        "file_name": F.substring_index("file_name", "/", -2),
    }
    return _select_lines_with_metadata(
        reader.text(f"{folder}/*/*.csv", lineSep="\n")
    ).withColumns(path_cols)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset at ``path`` and read it back.

    Every part file includes the header. An empty DataFrame produces one header-only file.
    """
    rows.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)
    logger.info("Wrote %s", path)
    reader = rows.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, schema=rows.schema)


def _select_lines_with_metadata(text: DataFrame) -> DataFrame:
    """Select each line with its file path and ``split``, the byte offset of its input split."""
    columns = ("_metadata.file_path", "_metadata.file_block_start", "value")
    return text.select(*columns).toDF("file_name", "split", "line")


def _find_multiline_split_groups(lines: DataFrame) -> DataFrame:
    """Return the splits that may contain multiline records, with a group ID in ``stretch``.

    A group ends at a split boundary that no record can cross: either a line that would close any
    quote has followed the file's most recent unclosed quote, or no later split has such a line.
    """
    line, position = F.col("line"), F.col("position")
    closes_quote = line.contains('"') & ~has_unclosed_quote(F.concat(F.lit('"'), line))
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.max(F.when(has_unclosed_quote(line), position)).alias("last_open"),
        F.max(F.when(closes_quote, position)).alias("last_close"),
    )
    window = Window.partitionBy("file_name").orderBy("split")
    open_pos, close_pos = (
        F.when(F.col(name).isNotNull(), F.array("split", name))
        for name in ("last_open", "last_close")
    )
    last_open_pos = F.max(open_pos).over(window)
    last_close_pos = F.max(close_pos).over(window)
    is_open = F.coalesce(last_open_pos >= last_close_pos, last_open_pos.isNotNull())
    closes_later = F.max(close_pos).over(Window.partitionBy("file_name"))[0] > F.col(
        "split"
    )
    splits = splits.withColumns(
        {
            "has_breaks": open_pos.isNotNull(),
            "is_sealed": ~(is_open & closes_later).eqNullSafe(True),
        }
    )
    group_id = F.count_if("is_sealed").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    needs_merge = F.bool_or("has_breaks").over(
        Window.partitionBy("file_name", "stretch")
    )
    split_groups = splits.withColumn("stretch", group_id).withColumn(
        "needed", needs_merge
    )
    return split_groups.filter("needed").select(*_SPLIT_KEY, "stretch")


def _merge_multiline_records(lines: DataFrame, n_fields: int) -> DataFrame:
    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (file_name, _), group_rows in groupby(rows, itemgetter(0, 1)):
            records = join_quoted_lines(map(itemgetter(2), group_rows), n_fields)
            for chunk in batched(records, _RECORDS_PER_BATCH):
                yield pa.record_batch(
                    {"file_name": [file_name] * len(chunk), "line": chunk}
                )

    group_cols = ["file_name", "stretch"]
    sorted_lines = lines.repartition(*group_cols).sortWithinPartitions(
        *_SPLIT_KEY, "position"
    )
    binary_lines = sorted_lines.select(*group_cols, F.col("line").cast("binary"))
    merged = binary_lines.mapInArrow(merge_lines, "file_name string, line binary")
    return merged.withColumn("line", F.col("line").cast("string"))
