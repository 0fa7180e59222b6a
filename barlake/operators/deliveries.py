"""Parsing of incoming CSV files stored as ``(file_name, feed, csv_text)`` rows.

Each line is one record, so multiline quoted fields are not supported. Parsing runs in the JVM, in
the tasks that read the files. Invalid lines are flagged as malformed instead of raising errors.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from barlake.functions.csv_text import (
    has_malformed_quotes,
    has_type_mismatch,
    is_number,
    parse_field,
    split_fields,
    split_lines,
    strip_carriage_return,
)
from barlake.sources.schemas import FEEDS

# Ordered narrowest to widest: a column gets the widest type required by any of its values.
_INFERRED_TYPES = ("bigint", "double", "string")


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per non-empty line.

    Each row has ``line_no``, ``line``, its ``fields`` and the file's ``header``. The header is
    line 0. An empty file produces a single row with nulls in these columns.
    """
    # With a non-outer explode, Catalyst adds an empty-array filter that splits each file twice more.
    exploded_lines = F.posexplode_outer("lines").alias("line_no", "line")
    return (
        files_df.withColumn("lines", split_lines(F.col("csv_text")))
        .withColumn("header", split_fields(F.get("lines", 0)))
        .select("file_name", "feed", "header", exploded_lines)
        .withColumn("fields", split_fields(F.col("line")))
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Number the lines of files read in splits as ``(file_name, feed, split, line)``.

    The output matches ``explode_file_lines``. Headers and line offsets are computed from just one
    aggregated row per split.
    """
    non_empty_df = lines_df.withColumn(
        "line", strip_carriage_return(F.col("line"))
    ).filter(F.col("line") != "")
    indexed_df = non_empty_df.withColumn("position", F.monotonically_increasing_id())
    splits_df = indexed_df.groupBy("file_name", "split").agg(
        F.count("*").alias("n_lines"),
        F.min(F.struct("position", "line")).alias("first"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    offsets_df = splits_df.select(
        *(
            "file_name",
            "split",
            F.first("first.line").over(file_window).alias("header"),
        ),
        (
            F.sum("n_lines").over(file_window)
            - F.col("n_lines")
            - F.col("first.position")
        ).alias("shift"),
    )
    return indexed_df.join(offsets_df, ["file_name", "split"]).select(
        *("file_name", "feed", split_fields(F.col("header")).alias("header")),
        (F.col("position") + F.col("shift")).alias("line_no"),
        *("line", split_fields(F.col("line")).alias("fields")),
    )


def read_typed(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file's data lines into ``schema`` by field position. See ``parse_records``."""
    return parse_records(_filter_data_lines(explode_file_lines(files_df)), schema)


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``(file_name, line)`` rows into ``schema`` by field position.

    A record with an unclosed quote, the wrong field count or a type mismatch is flagged as
    ``malformed``: its values are null and ``raw_line`` holds the original text.
    """
    fields = [(F.get("fields", index), field) for index, field in enumerate(schema)]
    type_mismatches = [
        has_type_mismatch(text, field.dataType) for text, field in fields
    ]
    has_format_error = (F.size("fields") != len(schema)) | has_malformed_quotes(
        F.col("line")
    )
    is_malformed = F.col("malformed")
    parsed_columns = [
        F.when(~is_malformed, parse_field(text, field.dataType)).alias(field.name)
        for text, field in fields
    ]
    return (
        records_df.withColumn("fields", split_fields(F.col("line")))
        .withColumn(
            "malformed", reduce(operator.or_, type_mismatches, has_format_error)
        )
        .select(
            "file_name",
            *parsed_columns,
            is_malformed,
            F.when(is_malformed, F.col("line")).alias("raw_line"),
        )
    )


def flag_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines from ``explode_file_lines`` with a ``malformed`` flag.

    Each line is validated against its own file's header.
    """
    numeric_types = {
        name: field.dataType
        for feed in FEEDS.values()
        for name, field in feed.columns_by_header.items()
        if field.dataType != StringType()
    }
    type_mismatches = [
        has_type_mismatch(_get_field_by_name(name), dtype)
        for name, dtype in numeric_types.items()
    ]
    has_format_error = (F.size("fields") != F.size("header")) | has_malformed_quotes(
        F.col("line")
    )
    return _filter_data_lines(lines_df).withColumn(
        "malformed", reduce(operator.or_, type_mismatches, has_format_error)
    )


def parse_feed_records(flagged_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's well-formed lines into its declared schema, keeping the file name.

    Columns are resolved by header name, so their order may vary. Missing columns are null.
    """
    parsed_columns = [
        parse_field(_get_field_by_name(name), field.dataType).alias(field.name)
        for name, field in FEEDS[feed].columns_by_header.items()
    ]
    return flagged_df.filter((F.col("feed") == feed) & ~F.col("malformed")).select(
        "file_name", *parsed_columns
    )


def infer_file_schemas(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file and count its non-empty values.

    Lines whose field count differs from the header's are ignored. Empty columns get a null type.
    """
    valid_fields = F.when(F.size("fields") == F.size("header"), F.col("fields"))
    cells_df = explode_file_lines(files_df).select(
        "file_name",
        "header",
        "line_no",
        F.posexplode(valid_fields).alias("index", "text"),
    )
    text = F.col("text")
    is_value = (F.col("line_no") > 0) & (text != "")
    is_integer = parse_field(text, LongType()).isNotNull()
    type_index = F.when(
        is_value, F.when(is_integer, 0).when(is_number(text), 1).otherwise(2)
    )
    grouped_by_column = cells_df.groupBy(
        "file_name",
        (F.col("index") + 1).alias("ordinal"),
        F.get("header", "index").alias("column_name"),
    )
    return grouped_by_column.agg(
        F.get(F.lit(list(_INFERRED_TYPES)), F.max(type_index)).alias("data_type"),
        F.count_if(is_value).alias("n_values"),
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("line_no") > 0)


def _get_field_by_name(name: str) -> Column:
    return F.get("fields", F.array_position("header", name).cast("int") - 1)
