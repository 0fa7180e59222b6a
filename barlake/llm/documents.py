"""Shared helpers for corpus operators: document loading, tokenization, keys and folds.

Operators require ``doc_id`` and ``text`` columns. Ids may be null or duplicated, so rows are
identified by the composite ``KEY``: the id, sorted nulls last, and a hash of the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.folders import get_hadoop_fs_and_path
from barlake.sources.tables import read_table, table_path

KEY = ("doc_order", "doc_version")
KEY_SCHEMA = "doc_order long, doc_version long"
# In Java, \S matches anything except space and the control characters tab through carriage return.
WORD = r"\S+"
_NULL_ID_ORDER = 2**63 - 1
_MIN_SPLIT_BYTES = 4 << 20
_REPEATS_PER_CHUNK = 1 << 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if too small for one input split per core."""
    docs = read_table(spark, data_dir, "documents")
    filesystem, path = get_hadoop_fs_and_path(spark, table_path(data_dir, "documents"))
    parallelism = spark.sparkContext.defaultParallelism
    if filesystem.getContentSummary(path).getLength() < parallelism * _MIN_SPLIT_BYTES:
        return docs.repartition(parallelism)
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def document_key(*extra_cols: str) -> list[Column]:
    """Build the ``KEY`` columns, including ``extra_cols`` in the version hash."""
    doc_id = F.col("doc_id").cast("long")
    doc_order = F.coalesce(doc_id, F.lit(_NULL_ID_ORDER))
    return [
        doc_order.alias(KEY[0]),
        F.xxhash64(doc_id.isNull(), "text", *extra_cols).alias(KEY[1]),
    ]


def doc_id_from_order(doc_order: Column) -> Column:
    """Recover the nullable ``doc_id`` from the first column of ``KEY``."""
    return F.when(doc_order != _NULL_ID_ORDER, doc_order)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``; false for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that don't collide with any column of ``df``."""
    max_underscores = max(len(name) - len(name.lstrip("_")) for name in df.columns)
    return ["_" * (max_underscores + 1) + name for name in names]


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``doc_id`` hash, independent of input order."""
    return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a zero-based copy index."""
    (start_col,) = make_temp_column_names(df, "first")
    last_index = F.col(count_col).cast("long") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_REPEATS_PER_CHUNK))
    indices = F.sequence(
        F.col(start_col), F.least(F.col(start_col) + _REPEATS_PER_CHUNK - 1, last_index)
    )
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        start_col, F.explode(chunk_starts)
    )
    return chunks.withColumn(count_col, F.explode(indices)).drop(start_col)


def select_documents(
    docs: DataFrame, selection: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the rows of ``docs`` listed in ``selection`` (``KEY``, ``copies``), with all columns.

    Rows with the same key are treated as duplicates. The first, ordered by its non-text columns,
    is repeated ``copies`` times.
    """
    (row_col,) = make_temp_column_names(docs, "row")
    row_struct = F.struct("*")
    keyed = docs.select(*document_key(*extra_cols), row_struct.alias(row_col))
    first_row = F.min_by(row_col, F.to_json(F.col(row_col).dropFields("text")))
    deduplicated = keyed.groupBy(*KEY).agg(first_row.alias(row_col))
    copy_counts = selection.groupBy(*KEY).agg(F.sum("copies").alias("copies"))
    return repeat_rows(deduplicated.join(copy_counts, list(KEY)), "copies").select(
        f"{row_col}.*"
    )
