"""From raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Every stage except the last returns input rows with all columns unchanged, so
extra columns of any name pass through. Empty input produces empty output.

``run`` returns the last stage's result. ``export``, which the command line calls, writes every
stage's result along with the token batches and a report of what each stage retained.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barlake.llm.compression_quality import CompressionClassifier
from barlake.llm.documents import read_documents
from barlake.llm.exact_dedup import drop_exact_duplicates
from barlake.llm.jaccard_join import drop_near_duplicates
from barlake.llm.length_buckets import fill_batches, plan_batches
from barlake.llm.reports import funnel, padding_by_bucket
from barlake.llm.source_mixing import apply_mix, plan_mix
from barlake.llm.staging import ResumableSteps, stage
from barlake.llm.tokens import Tokenizer
from barlake.session import build_session
from barlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on ``labels``.

    Null and empty texts are dropped. Each row is scored independently on its full text.
    """
    return CompressionClassifier.fit(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id (nulls last).

    Null text is treated as empty. Fully identical rows are deduplicated too.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    The row with the smallest id is kept (nulls last). Texts without words never match, so they are
    all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to weights 3, 1, 2, 3, ..., targeting the input corpus size.

    Each document appears at most twice. The null source is ordered last, and a text without words
    appears once per full copy of its source.
    """
    return apply_mix(docs, plan_mix(docs, weights=(3, 1, 2), scale=1.0, max_copies=2))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch and a slot.

    Duplicate rows are each packed, long texts are split, and null or empty text becomes one end
    token. Pass the result and the same ``docs`` to ``fill_batches`` to build padded token arrays.
    """
    return plan_batches(docs, Tokenizer.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("jaccard_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def export(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> dict[str, DataFrame]:
    """Write each stage, ``batches``, ``funnel`` and ``padding`` to subdirectories of ``output``.

    Returns the DataFrames keyed by name. With ``resume``, an interrupted run continues after its
    last completed step; the inputs must be unchanged.
    """
    steps = ResumableSteps(spark, output, resume)
    docs_by_stage = {"documents": read_documents(spark, sf_dir)}
    *selection_stages, (packing_name, packing_fn) = STAGES
    docs = docs_by_stage["documents"]
    for name, stage_fn in selection_stages:
        docs = docs_by_stage[name] = steps.store(
            name, partial(stage_fn, spark, docs, sf_dir)
        )
    plan_df = steps.store(packing_name, partial(packing_fn, spark, docs, sf_dir))
    steps.store("batches", partial(fill_batches, docs, plan_df, Tokenizer.load()))
    steps.store("funnel", partial(funnel, docs_by_stage))
    steps.store("padding", partial(padding_by_bucket, plan_df))
    return steps.results


def main(argv: Sequence[str] | None = None) -> None:
    """Export the corpus given on the command line and print the funnel and padding reports."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages and batches"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on with a run that was stopped"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    outputs = export(spark, args.source, args.output, args.resume)
    totals_df = outputs["funnel"].groupBy("position", "stage").sum("n_rows", "n_bytes")
    totals_df.toDF("position", "stage", "n_rows", "n_bytes").sort("position").show()
    outputs["padding"].sort("bucket_length").show()


if __name__ == "__main__":
    main()
