"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The *directory* maps the leading bits of a text's hash key to a bucket, so each bucket covers a key
range. It doubles while any bucket is over capacity. Each *page* of a bucket is processed by one
task, which chains distinct texts with the same key and compares their bytes, so hash collisions
never merge different texts. Splitting can't separate duplicates of one text; their bucket gets
overflow pages instead.

Only built-in Spark expressions are used. Texts are shuffled once to partition them by page, and
again if the directory is too large to broadcast. Larger pages reduce the directory size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.documents import (
    KEY,
    doc_id_from_order,
    document_key,
    select_documents,
    text_or_empty,
)
from barlake.llm.staging import join_summary, stage

# Match runs of ASCII whitespace, except a single space, where replacement would be a no-op.
_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


@dataclass(frozen=True)
class HashIndex:
    """A hash index on document text, with whitespace runs collapsed to a single space.

    ``directory`` has ``2 ** depth`` slots, each with its ``bucket``, ``local_depth`` and
    ``n_pages``. ``entries`` has one row per document, with its ``bucket``, ``page``, ``key`` and
    ``link``, the position of its text in that page's collision chain for the key.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, page_rows: int = 4096, key_bits: int = 62
    ) -> "HashIndex":
        """Index every row by its full text, in pages of up to roughly ``page_rows`` rows.

        Neither ``page_rows`` nor ``key_bits`` affects which texts count as duplicates. Columns
        other than ``doc_id`` and ``text`` are ignored.
        """
        normalized_text = F.regexp_replace(
            text_or_empty(), _WHITESPACE_PATTERN, " "
        ).cast("binary")
        hash_key = F.shiftrightunsigned(F.xxhash64("body"), 64 - key_bits)
        hashed = docs.select(
            "doc_id", *document_key(), normalized_text.alias("body")
        ).withColumn("key", hash_key)
        key_counts = stage(
            hashed.groupBy("key").agg(F.count("*").alias("n_rows")), "hash-keys"
        )
        depth, directory = _grow_directory(key_counts, page_rows, key_bits)
        bucketed = hashed.withColumn(
            "slot", F.shiftright("key", key_bits - depth)
        ).join(directory.select("slot", "bucket", "n_pages"), "slot")
        # Salt with the partition id: it spreads identical rows and is stable across task retries.
        salt = F.xxhash64(*KEY, F.spark_partition_id())
        paged = bucketed.withColumn("page", F.pmod(salt, "n_pages"))
        return cls(depth, directory, stage(_fill_pages(paged), "hash-pages"))

    def groups(self) -> DataFrame:
        """Return the duplicate group of each input row.

        Output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        ``KEY``. Null text is treated as empty. Exactly one row per group is kept, even with ties:
        the one with the smallest id, nulls last. Empty input produces empty output.
        """
        join_keys = ["key", "page", "link"]
        heads = self.entries.filter(F.col("body").isNotNull())
        cross_page_stats = heads.groupBy("key", "body").agg(
            F.min(F.struct(*KEY, "page")).alias("first"),
            F.sum("n_on_page").alias("n_in_all"),
        )
        overflow = join_summary(heads, cross_page_stats, ["key", "body"])
        overflow = overflow.select(*join_keys, "first", "n_in_all")
        on_first_page = F.coalesce(F.col("first.page") == F.col("page"), F.lit(True))
        return self.entries.join(overflow, join_keys, "left").select(
            "doc_id",
            doc_id_from_order(F.coalesce("first.doc_order", "first_on_page")).alias(
                "keep_id"
            ),
            F.coalesce("n_in_all", "n_on_page").alias("group_size"),
            (F.col("is_head") & on_first_page).alias("kept"),
            "text_sha256",
            *KEY,
        )


def drop_exact_duplicates(docs: DataFrame, page_rows: int = 4096) -> DataFrame:
    """Return the rows marked ``kept`` by ``HashIndex.groups``, with their columns unchanged."""
    canonical_rows = HashIndex.build(docs, page_rows).groups().filter("kept")
    return select_documents(docs, canonical_rows.withColumn("copies", F.lit(1)))


def _grow_directory(
    key_counts: DataFrame, page_rows: int, key_bits: int
) -> tuple[int, DataFrame]:
    """Double the directory until all buckets fit, starting at the minimum depth for the keys."""
    depth = min((key_counts.count() // page_rows).bit_length(), key_bits)
    slots = (
        key_counts.sparkSession.range(1 << depth)
        .toDF("slot")
        .withColumn("local_depth", F.lit(depth))
    )
    # Cap each key's load at half a page, since splitting can't separate rows with the same key.
    capped_load = F.least("n_rows", F.lit(max(page_rows // 2, 1)))
    bucket_window = Window.partitionBy("bucket")
    while True:
        slot_loads = key_counts.groupBy(
            F.shiftright("key", key_bits - depth).alias("slot")
        ).agg(F.sum(capped_load).alias("load"), F.sum("n_rows").alias("n_rows"))
        slot_stats = slots.join(slot_loads, "slot", "left").fillna(0)
        slot_stats = slot_stats.withColumn("bucket", _first_slot(depth))
        n_pages = F.ceil(F.sum("n_rows").over(bucket_window) / page_rows).alias(
            "n_pages"
        )
        is_overfull = (F.sum("load").over(bucket_window) > page_rows).alias("overfull")
        directory = stage(
            slot_stats.select("slot", "bucket", "local_depth", n_pages, is_overfull),
            "hash-directory",
        )
        if depth == key_bits or directory.filter("overfull").isEmpty():
            return depth, directory.drop("overfull")
        depth += 1
        slots = directory.select(
            F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1)).alias("slot"),
            (F.col("local_depth") + F.col("overfull").cast("int")).alias("local_depth"),
        )


def _first_slot(depth: int) -> Column:
    """Return the bucket id, which is the first directory slot that points to the bucket."""
    return F.col("slot") - F.col("slot") % F.pow(
        2.0, depth - F.col("local_depth")
    ).cast("long")


def _fill_pages(df: DataFrame) -> DataFrame:
    """Build each page's collision chains, storing text bytes only for cross-page comparison."""
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("body")
    group_window = Window.partitionBy("bucket", "page", "key", "body").orderBy(*KEY)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = df.repartition("bucket", "page").withColumns(
        {
            "is_head": F.row_number().over(group_window) == 1,
            "first_on_page": F.min("doc_order").over(full_group_window),
            "n_on_page": F.count("*").over(full_group_window),
        }
    )
    with_links = with_counts.withColumn("link", F.dense_rank().over(chain_window))
    stored_body = F.when(F.col("is_head") & (F.col("n_pages") > 1), F.col("body"))
    entries = with_links.withColumns(
        {"text_sha256": F.sha2("body", 256), "body": stored_body}
    )
    return entries.drop("slot", "n_pages")
