"""Pack documents into token-budget batches, using length buckets that minimise padding.

Every sequence is padded to the length of its bucket. The length histogram has at most
``max_length`` rows regardless of corpus size, and dynamic programming over it finds the optimal
bucket boundaries.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import (
    arrow_schema,
    map_rows,
    counts_to_offsets,
    batches_to_rows,
    chunk_texts,
)
from barlake.llm.documents import KEY, document_key, repeat_rows, text_or_empty
from barlake.llm.running_totals import with_exclusive_prefix_sums
from barlake.llm.staging import stage
from barlake.llm.tokens import Tokenizer

_STRIPE_BITS = 14
_COPIES_PER_CHUNK = 64
# Each chunk of texts shares one table of distinct words, which uses a few times this much memory.
_TOKENIZE_CHUNK_BYTES = 32 << 20


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket lengths that minimise total padding.

    ``histogram`` maps a length to its number of sequences. Ties favour earlier boundaries.
    """
    lengths = sorted(histogram)
    cum_counts = counts_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    n_buckets = min(n_buckets, len(lengths))
    # min_cost[k, j] is the minimum padded token count for the j shortest lengths in k buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        backpointers[1:, end], min_cost[1:, end] = costs.argmin(axis=1), costs.min(
            axis=1
        )
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries[::-1]


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32768,
    seed: int = 42,
) -> DataFrame:
    """Assign every token of every document to a batch of at most ``token_budget`` padded tokens.

    Each document ends with the end token, so a null or empty text is one token. Long documents are
    split into sequences of ``max_length``; nothing is truncated. Sequences are shuffled by ``seed``
    within their bucket, and only a bucket's last batch may be partially filled.

    Returns one row per sequence: ``doc_id``, ``copy`` (zero-based index among duplicate rows),
    ``token_start``, ``n_tokens``, ``bucket_length``, ``padding``, ``batch_id`` (consecutive from
    0), ``slot`` and KEY. The result is independent of the row order of ``docs``. Rows with null ids
    are included, empty input gives empty output, and other columns are ignored.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError("Need at least one bucket, and 0 < max_length <= token_budget")
    sequences = stage(_split_into_sequences(docs, tokenizer, max_length), "sequences")
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets) or [max_length]
    n_sequences = [0] * len(boundaries)
    for length, count in histogram.items():
        n_sequences[bisect_left(boundaries, length)] += count
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    n_batches = [
        -(-count // batch_size) for count, batch_size in zip(n_sequences, batch_sizes)
    ]
    bucket_length, batch_size, first_batch_id = (
        F.lit(values).cast("array<long>")[F.col("bucket")]
        for values in (boundaries, batch_sizes, list(accumulate(n_batches, initial=0)))
    )

    sequence_key = [*KEY, "copy", "token_start"]
    bucketed = sequences.withColumns(
        {
            "bucket": F.size(
                F.filter(F.lit(boundaries), lambda end: end < F.col("n_tokens"))
            ),
            "draw": F.xxhash64(F.lit(seed), *sequence_key),
        }
    )
    stripe = F.shiftright("draw", 64 - _STRIPE_BITS)
    sort_cols = ["draw", *sequence_key]
    ranked = with_exclusive_prefix_sums(
        bucketed, "bucket", sort_cols, stripe, {"place": F.lit(1)}
    )
    return ranked.select(
        *("doc_id", "copy", "token_start", "n_tokens"),
        bucket_length.alias("bucket_length"),
        (bucket_length - F.col("n_tokens")).alias("padding"),
        (first_batch_id + F.floor(F.col("place") / batch_size)).alias("batch_id"),
        (F.col("place") % batch_size).alias("slot"),
        *KEY,
    )


def fill_batches(docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build training batches from a ``plan_batches`` result.

    Returns ``batch_id``, ``bucket_length`` and the arrays ``doc_ids``, ``lengths`` and
    ``token_ids`` in slot order. ``token_ids`` is padded with the end token.
    """
    # Shuffle only token ids, never texts, using the smallest integer type that fits the vocabulary.
    end_token = tokenizer.end_token
    id_type = tokenizer.id_type.newbyteorder("<")

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _map_text_chunks(tokenizer.batch_encoder(), batches):
            buffers = (
                ids.offsets.to_numpy() * id_type.itemsize,
                ids.values.to_numpy().astype(id_type),
            )
            yield pa.Array.from_buffers(
                pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
            )

    def slice_sequences(documents: Iterator[tuple]) -> Iterator[tuple]:
        for ids, assignments in documents:
            for start, n_tokens, *assignment in map(dict.values, assignments):
                offset = start * id_type.itemsize
                yield n_tokens, *assignment, ids[
                    offset : offset + n_tokens * id_type.itemsize
                ]

    def pad_batches(sequences: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (batch_id, length), rows in groupby(
            batches_to_rows(sequences), itemgetter(0, 1)
        ):
            _, _, doc_ids, lengths, packed_ids = zip(*rows)
            ids = np.full((len(packed_ids), length), end_token, np.int32)
            for row, sequence_bytes, n_tokens in zip(ids, packed_ids, lengths):
                row[:n_tokens] = np.frombuffer(sequence_bytes, id_type)
            slots = pa.ListArray.from_arrays(
                np.arange(0, ids.size + 1, length), ids.ravel()
            )
            token_ids = pa.ListArray.from_arrays([0, len(slots)], slots)
            yield pa.record_batch(
                [[batch_id], [length], [doc_ids], [lengths], token_ids], schema
            )

    doc_id_type = plan.schema["doc_id"].dataType.simpleString()
    fields = (
        f"batch_id long, bucket_length long, doc_ids array<{doc_id_type}>, lengths array<long>, "
        "token_ids array<array<int>>"
    )
    schema = arrow_schema(fields)
    encoded = docs.select(*document_key(), encode_texts(text_or_empty()).alias("ids"))
    assignment = F.struct(
        "token_start", "n_tokens", "batch_id", "bucket_length", "slot", "doc_id"
    )
    copy_chunk = F.floor(F.col("copy") / _COPIES_PER_CHUNK)
    assignments = plan.groupBy(*KEY, copy_chunk).agg(
        F.collect_list(assignment).alias("places")
    )
    sequences = map_rows(
        encoded.dropDuplicates(list(KEY))
        .join(assignments, list(KEY))
        .select("ids", "places"),
        slice_sequences,
        f"n_tokens long, batch_id long, bucket_length long, slot long, doc_id {doc_id_type}, ids binary",
    )
    ordered = sequences.repartition("batch_id").sortWithinPartitions("batch_id", "slot")
    rows = ordered.select("batch_id", "bucket_length", "doc_id", "n_tokens", "ids")
    return rows.mapInArrow(pad_batches, fields)


def _map_text_chunks(
    function: Callable[[pa.Array], pa.ChunkedArray], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for batch in batches:
        for texts in chunk_texts(batch, _TOKENIZE_CHUNK_BYTES):
            yield from function(texts).chunks


def _split_into_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _map_text_chunks(tokenizer.batch_counter(), batches)

    token_counts = docs.select(
        "doc_id", *document_key(), count_tokens(text_or_empty()).alias("total")
    )
    copies = repeat_rows(
        token_counts.groupBy(token_counts.columns).agg(F.count("*").alias("copy")),
        "copy",
    )
    starts = F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))
    n_tokens = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    sequences = copies.withColumn("token_start", F.explode(starts))
    return sequences.withColumn("n_tokens", n_tokens).drop("total")
