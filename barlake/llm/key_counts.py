"""Look up the corpus-wide frequency of each document's fingerprints.

Most fingerprints occur once, and one row per fingerprint would be far larger than the texts.
Instead, documents are hash-partitioned into *blocks* and fingerprints into *shards*, both of
bounded size. Each block pre-aggregates its fingerprints and sends each shard four bytes per
distinct fingerprint. The shard sums the counts and responds with only the repeated fingerprints.

With millions of shards, each message would hold a single fingerprint, and the shard of a hot key
would receive a message from every block. Messages are therefore routed through enough levels of
*relays* to limit fan-in and fan-out to a few thousand. A relay aggregates the requests of a group
of senders for a range of shards, forwards them, and routes the responses back.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import (
    arrow_schema,
    rows_to_batches,
    batches_to_rows,
    run_starts,
)
from barlake.llm.documents import KEY, KEY_SCHEMA, document_key, text_or_empty

KeyExtractor = Callable[[bytes], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]
DescribeFn = Callable[[bytes, CountLookup], tuple]

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_SHARD = 2
_BYTES_PER_ROW = 64
# Up to 32 GiB of text needs no relays, and up to 128 TiB needs one relay level.
_MAX_FAN_OUT = 4096
_MESSAGE_SCHEMA = "sender long, range long, slots binary, counts binary"


def describe_with_counts(
    docs: DataFrame, extract_keys: KeyExtractor, describe: DescribeFn, fields: str
) -> DataFrame:
    """Return KEY, ``n_rows`` and the ``fields`` from ``describe(text, count_of)`` per document.

    ``extract_keys`` returns the 64-bit keys of a UTF-8 text. ``count_of`` maps those keys to their
    occurrence counts across all texts. Counts are never underestimated; hash collisions inflate
    them for about one key in 4,000. Rows with the same id and text are deduplicated into one
    document, with the original row count in ``n_rows``.
    """
    spark = docs.sparkSession
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    n_bytes = texts.agg(F.sum(F.length("text") + _BYTES_PER_ROW)).first()[0] or 0
    n_blocks = max(
        ceil(n_bytes / _BLOCK_BYTES), 4 * spark.sparkContext.defaultParallelism
    )
    n_shards = ceil(n_blocks / _BLOCKS_PER_SHARD)
    n_slots = np.uint64(n_shards << 32)
    hop = _Hop.first(n_shards)
    fields = f"{KEY_SCHEMA}, n_rows long, {fields}"
    schema = arrow_schema(fields)

    block_id = F.pmod(F.xxhash64(*KEY), F.lit(n_blocks))
    partitioned = texts.withColumn("block", block_id).repartition("block")
    blocks = partitioned.groupBy("block", *KEY).agg(
        F.count("*").alias("n_rows"), F.first("text").alias("text")
    )

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [extract_keys(text) for text in block["text"].to_pylist()]
        )
        slots, counts = np.unique(keys % n_slots, return_counts=True)
        return hop.pack(np.full(len(slots), block["block"][0].as_py()), slots, counts)

    def describe_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_totals = hop.totals(responses)

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            return lookup_totals(keys % n_slots)

        doc_rows = batches_to_rows(block.select([*KEY, "n_rows", "text"]).to_batches())
        rows = (
            (*metadata, *describe(text, lookup_counts)) for *metadata, text in doc_rows
        )
        return pa.Table.from_batches(rows_to_batches(rows, schema), schema)

    responses = hop.answer(
        blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(describe_block, fields)
    )


@dataclass(frozen=True)
class _Hop:
    """One level of the exchange. Each message covers a range of ``n_shards`` shards."""

    n_shards: int
    fan_out: int

    @classmethod
    def first(cls, total_shards: int) -> "_Hop":
        """Create the first hop of the exchange.

        All hops have the same fan-out, so a relay handles about as many slots as a block.
        """
        n_hops = 1
        while _MAX_FAN_OUT**n_hops < total_shards:
            n_hops += 1
        fan_out = ceil(total_shards ** (1 / n_hops))
        return cls(fan_out ** (n_hops - 1), fan_out)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the requests filtered to repeated slots, with their corpus-wide counts."""
        if self.n_shards > 1:
            return self._relay(requests)

        def sum_counts(messages: pa.Table) -> pa.Table:
            senders, slots, counts = self.unpack(messages)
            _, inverse = np.unique(slots, return_inverse=True)
            return self._pack_repeated(
                senders, slots, np.bincount(inverse, counts)[inverse]
            )

        return requests.groupBy("range").applyInArrow(sum_counts, _MESSAGE_SCHEMA)

    def totals(self, responses: pa.Table) -> CountLookup:
        """Build a function that maps slots to total counts from one sender's responses."""
        _, slots, totals = self.unpack(responses.sort_by("range"))
        slots, totals = np.append(slots, ~np.uint64(0)), np.append(totals, 1)

        def lookup_totals(query_slots: np.ndarray) -> np.ndarray:
            indices = slots.searchsorted(query_slots)
            return np.where(slots[indices] == query_slots, totals[indices], 1)

        return lookup_totals

    def pack(
        self, senders: np.ndarray, slots: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Encode one message per run of entries with the same sender and range.

        The upper 32 bits of a slot identify its shard.
        """
        ranges, local_slots = np.divmod(slots, np.uint64(self.n_shards << 32))
        starts = np.union1d(run_starts(senders), run_starts(ranges))

        def to_binary_array(values: np.ndarray) -> pa.Array:
            offsets = (values.itemsize * np.append(starts, len(values))).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

        return pa.table(
            {
                "sender": senders[starts],
                "range": ranges[starts].astype(np.int64),
                "slots": to_binary_array(local_slots.astype(self._place_type)),
                "counts": to_binary_array(np.minimum(counts, 2**32 - 1).astype("<u4")),
            }
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode messages into parallel arrays of senders, slots and counts."""
        packed_slots = messages["slots"].to_pylist()
        sizes = (
            np.array([len(payload) for payload in packed_slots], np.int64)
            // self._place_type.itemsize
        )
        range_starts = messages["range"].to_numpy().astype(np.uint64) * np.uint64(
            self.n_shards << 32
        )
        return (
            np.repeat(messages["sender"].to_numpy(), sizes),
            np.repeat(range_starts, sizes)
            + np.frombuffer(b"".join(packed_slots), self._place_type),
            np.frombuffer(b"".join(messages["counts"].to_pylist()), "<u4"),
        )

    @property
    def _place_type(self) -> np.dtype:
        return np.dtype("<u4" if self.n_shards == 1 else "<u8")

    def _relay(self, requests: DataFrame) -> DataFrame:
        next_hop = _Hop(self.n_shards // self.fan_out, self.fan_out)

        def forward_requests(messages: pa.Table) -> pa.Table:
            _, slots, counts = self.unpack(messages)
            slots, inverse = np.unique(slots, return_inverse=True)
            relay_ids = np.full(len(slots), messages["relay"][0].as_py())
            return next_hop.pack(relay_ids, slots, np.bincount(inverse, counts))

        def route_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            senders, slots, _ = self.unpack(messages)
            return self._pack_repeated(
                senders, slots, next_hop.totals(responses)(slots)
            )

        def get_parent_id(col_name: str) -> Column:
            return F.floor(F.col(col_name) / self.fan_out)

        relays = requests.withColumn("relay", get_parent_id("sender")).groupBy(
            "relay", "range"
        )
        responses = next_hop.answer(
            relays.applyInArrow(forward_requests, _MESSAGE_SCHEMA)
        )
        grouped_responses = responses.withColumn(
            "asked", get_parent_id("range")
        ).groupBy("sender", "asked")
        return relays.cogroup(grouped_responses).applyInArrow(
            route_responses, _MESSAGE_SCHEMA
        )

    def _pack_repeated(
        self, senders: np.ndarray, slots: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        is_repeated = totals > 1
        return self.pack(senders[is_repeated], slots[is_repeated], totals[is_repeated])
