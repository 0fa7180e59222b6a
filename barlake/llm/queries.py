"""Named queries that apply each corpus operator to the whole ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.compression_quality import CompressionClassifier
from barlake.llm.documents import KEY, in_fold, read_documents
from barlake.llm.exact_dedup import HashIndex
from barlake.llm.fuzzy_passages import PassageFinder
from barlake.llm.jaccard_join import JaccardJoin
from barlake.llm.language_mixture import LanguageModel
from barlake.llm.length_buckets import fill_batches, plan_batches
from barlake.llm.maximal_repeats import Repeats
from barlake.llm.pii import SpanClassifier
from barlake.llm.pii_candidates import KINDS
from barlake.llm.pii_examples import generate_synthetic_examples
from barlake.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from barlake.llm.source_mixing import plan_mix
from barlake.llm.staging import stage
from barlake.llm.tokens import Tokenizer
from barlake.sources.tables import read_table


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    model = CompressionClassifier.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    detected = SpanClassifier.fit(generate_synthetic_examples(spark)).find(
        read_documents(spark, sf_dir)
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep in each group."""
    return HashIndex.build(read_documents(spark, sf_dir)).groups().drop(*KEY)


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(body) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY body)
"""


def language_mixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages, training on the ``lang`` labels of 80% of the corpus."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(0, 5)
    predicted = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating substrings of at least 100 bytes."""
    docs = read_documents(spark, sf_dir)
    return (
        Repeats.find(docs, min_bytes=100)
        .remove_from(docs)
        .select(
            *("doc_id", "n_bytes"),
            (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2."""
    plan = plan_mix(
        read_documents(spark, sf_dir), weights=(3, 1, 2), scale=1.5, max_copies=2
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def copied_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of an earlier passage."""
    deduped = PassageFinder().remove_passages(read_documents(spark, sf_dir))
    return deduped.withColumn(
        "source_ids", F.sort_array(F.array_distinct("passages.source_id"))
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    join = JaccardJoin.build(
        read_documents(spark, sf_dir), shingle_words=4, threshold=0.85
    )
    return join.components().drop(*KEY)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return text statistics and filter results, using documents labelled good as the reference."""
    docs = read_documents(spark, sf_dir)
    trusted = read_table(spark, sf_dir, "labels").filter(F.col("quality") == 1)
    return apply_quality_rules(docs, LikelihoodRatio.fit(docs, trusted)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sequence's batch and slot, with a digest of the batch's padded token ids."""
    docs = read_documents(spark, sf_dir)
    tokenizer = Tokenizer.load()
    plan = stage(plan_batches(docs, tokenizer), "plan")
    batches = fill_batches(docs, plan, tokenizer)
    digests = batches.select("batch_id", F.xxhash64("token_ids").alias("batch_digest"))
    with_digests = plan.join(stage(digests, "digests"), "batch_id")
    return with_digests.select(*plan.drop(*KEY).columns, "batch_digest")
