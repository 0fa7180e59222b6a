"""Find all occurrences of long repeated substrings in a corpus and keep only the first.

A corpus-wide suffix array would not fit on one machine, so it is built in independent partitions:

1. A *window* of ``min_bytes`` can repeat only if it contains no unique k-mer. Counting a sample of
   the k-mers prunes most windows, with no false negatives.
2. A window's minimizer (smallest k-mer) is its *anchor*. Consecutive windows sharing an anchor form
   a *fragment*. Equal windows have equal anchors, so each anchor can be searched independently.
   Identical fragments are deduplicated before the shuffle.
3. Tasks scan the enhanced suffix array of each anchor's fragments for maximal repeats.
4. Overlapping repeats with the same occurrences are merged across fragments.

Strings are compared bytewise, and matches never cross document boundaries.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.llm.batches import map_rows, ranges, run_starts
from barlake.llm.documents import (
    KEY,
    KEY_SCHEMA,
    doc_id_from_order,
    document_key,
    text_or_empty,
)
from barlake.llm.expressions import let
from barlake.llm.fingerprints import byte_hashes, minimizers, ngram_hashes
from barlake.llm.key_counts import CountLookup, describe_with_counts
from barlake.llm.spans import merge_overlaps
from barlake.llm.staging import stage
from barlake.llm.suffix_intervals import anchored_repeats

_PROBES_PER_WINDOW = 7
# The *layout* hash of a set of occurrences is sum(hash(text) * _RADIX ** start) modulo 2 ** 64.
# Shifting all of them by one byte multiplies it by _RADIX, so it can be normalized for position.
_RADIX = 0xD1342543DE82EF95
_MODULUS = 1 << 64
_FRAGMENT_SCHEMA = (
    "anchor array<long>, lead array<int>, bytes array<binary>, starts array<array<int>>, "
    "layout array<long>"
)
_GROUP_SCHEMA = (
    f"{KEY_SCHEMA}, start int, end int, n_occurrences long, layout long, anchor long, "
    "fragment_id array<long>, offset array<int>, is_cut array<boolean>"
)


@dataclass(frozen=True)
class Repeats:
    """Repeated substrings, stored as fragment ``groups`` and fragment locations (``places``).

    Texts are searched in full as UTF-8 bytes; null, empty and short texts have no repeats.
    Occurrences are ordered by id (nulls last), then start offset. Rows with the same id and text
    count as one document. Empty input produces empty output, and other columns are ignored.
    """

    groups: DataFrame
    places: DataFrame

    @classmethod
    def find(
        cls, docs: DataFrame, min_bytes: int = 100, max_fragments: int = 4096
    ) -> "Repeats":
        """Search for repeats of at least ``min_bytes``.

        Skewed anchors with more than ``max_fragments`` distinct fragments are searched window by
        window to bound task memory. This does not change which bytes are found.
        """
        sampler = _WindowSampler(min_bytes)
        doc_fragments = describe_with_counts(
            docs, sampler.probes, sampler.fragments, _FRAGMENT_SCHEMA
        )
        fragment_cols = F.inline(
            F.arrays_zip(*StructType.fromDDL(_FRAGMENT_SCHEMA).names)
        )
        fragments = stage(doc_fragments.select(*KEY, fragment_cols), "fragments")
        fragments = _split_skewed_anchors(fragments, min_bytes, max_fragments)
        locations = fragments.select(*KEY, "anchor", _fragment_id(), "starts")
        return cls(stage(_search(fragments, min_bytes), "repeats"), locations)

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence of each maximal repeat.

        Returns ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id``, ``start``, ``is_first``
        and KEY. A repeat extends as far as all its occurrences match. It may be split only around
        a substring that has additional occurrences. Every repeated window is grouped with all its
        duplicates.
        """
        merged_groups = merge_overlaps(self.groups, [*KEY, "n_occurrences", "layout"])
        return self._occurrences(merged_groups).drop("is_cut")

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove all but the first occurrence of each repeat from the searched documents.

        Returns ``doc_id``, ``n_bytes``, ``spans`` (merged removed ranges, ``start`` to exclusive
        ``end``) and ``kept_bytes`` for each input row. Removal may split a multibyte character.
        """
        duplicates = self._occurrences(self.groups).filter(
            F.col("is_cut") & ~F.col("is_first")
        )
        end = (F.col("start") + F.col("length")).alias("end")
        merged_spans = merge_overlaps(duplicates.select(*KEY, "start", end), KEY)
        doc_spans = merged_spans.groupBy(*KEY).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
        )
        content = text_or_empty().cast("binary").alias("bytes")
        texts = docs.select("doc_id", *document_key(), content)
        kept_bytes = let(
            F.col("bytes"), lambda text: _remove_spans(text, F.col("cuts"))
        )
        return texts.join(doc_spans, list(KEY), "left").select(
            "doc_id",
            F.length("bytes").cast("long").alias("n_bytes"),
            F.coalesce("cuts", F.array().cast(doc_spans.schema["cuts"].dataType)).alias(
                "spans"
            ),
            F.coalesce(kept_bytes, "bytes").alias("kept_bytes"),
        )

    def _occurrences(self, groups: DataFrame) -> DataFrame:
        members = groups.select(
            F.xxhash64(*KEY, "start", "end", "layout").alias("repeat_id"),
            (F.col("end") - F.col("start")).alias("length"),
            F.struct(*KEY, "start").alias("first"),
            *(
                "n_occurrences",
                "anchor",
                F.inline(F.arrays_zip("fragment_id", "offset", "is_cut")),
            ),
        )
        joined = self.places.join(members, ["anchor", "fragment_id"])
        exploded = joined.withColumn("start", F.explode("starts"))
        return exploded.withColumn("start", F.col("start") + F.col("offset")).select(
            *("repeat_id", "length", "n_occurrences"),
            *(doc_id_from_order(F.col("doc_order")).alias("doc_id"), "start"),
            (F.struct(*KEY, "start") == F.col("first")).alias("is_first"),
            *(*KEY, "is_cut"),
        )


@dataclass(frozen=True)
class _WindowSampler:
    """Samples probe k-mers and groups a text's windows into fragments by anchor."""

    window: int

    @property
    def k(self) -> int:
        return max((self.window - 4) // 3, 1)

    @property
    def kmers_per_window(self) -> int:
        return self.window - self.k + 1

    def is_probe(self, kmers: np.ndarray) -> np.ndarray:
        return kmers <= min(
            _MODULUS * _PROBES_PER_WINDOW // self.kmers_per_window, _MODULUS - 1
        )

    def probes(self, text: bytes) -> np.ndarray:
        kmers = ngram_hashes(byte_hashes(text), self.k)
        return kmers[self.is_probe(kmers)]

    def fragments(self, text: bytes, count_lookup: CountLookup) -> tuple:
        """Return the distinct fragments of windows that may repeat, as ``_FRAGMENT_SCHEMA``."""
        kmers = ngram_hashes(byte_hashes(text), self.k)
        probes = np.flatnonzero(self.is_probe(kmers))
        unique_idx = np.concatenate(
            [[-1], probes[count_lookup(kmers[probes]) == 1], [len(kmers)]]
        )
        n_windows = np.maximum(np.diff(unique_idx) - self.kmers_per_window, 0)
        if not n_windows.any():
            return [], [], [], [], []
        windows = ranges(unique_idx[:-1] + 1, n_windows)
        anchors = minimizers(kmers, self.kmers_per_window)[windows]
        boundaries = run_starts(anchors)
        starts = windows[boundaries]
        anchors = anchors[boundaries]
        ends = np.append(windows[boundaries[1:] - 1], windows[-1]) + self.window
        starts_by_fragment = defaultdict(list)
        for start, end in zip(starts.tolist(), ends.tolist()):
            starts_by_fragment[text[start:end]].append(start)
        all_starts = list(starts_by_fragment.values())
        first_idx = np.searchsorted(starts, [offsets[0] for offsets in all_starts])
        terms = xxhash.xxh3_64_intdigest(text) * np.uint64(_RADIX) ** starts.astype(
            np.uint64
        )
        term_by_start = dict(zip(starts.tolist(), terms.tolist()))
        return (
            kmers[anchors[first_idx]].view(np.int64),
            (anchors - starts)[first_idx].astype(np.int32),
            list(starts_by_fragment),
            all_starts,
            [
                _to_signed_int64(sum(map(term_by_start.get, offsets)))
                for offsets in all_starts
            ],
        )


def _split_skewed_anchors(
    fragments: DataFrame, window_size: int, max_fragments: int
) -> DataFrame:
    """Split fragments of skewed anchors into single windows, re-keyed by their content hash."""
    counts = (
        fragments.select("anchor", F.xxhash64("bytes"))
        .distinct()
        .groupBy("anchor")
        .count()
    )
    hot_keys = stage(
        counts.filter(F.col("count") > max_fragments).select("anchor"), "crowded"
    )
    if hot_keys.isEmpty():
        return fragments
    powers = F.lit(
        [_to_signed_int64(pow(_RADIX, shift, _MODULUS)) for shift in range(window_size)]
    )
    shifts = F.explode(F.sequence(F.lit(0), F.length("bytes") - window_size))
    content = F.substring("bytes", F.col("shift") + 1, window_size)
    windows = (
        fragments.join(hot_keys, "anchor", "semi")
        .withColumn("shift", shifts)
        .select(
            *KEY,
            F.xxhash64(F.lit("anchor"), content).alias("anchor"),
            F.lit(0).alias("lead"),
            content.alias("bytes"),
            F.transform("starts", lambda start: start + F.col("shift")).alias("starts"),
            _decimal_to_signed_int64(
                _to_decimal(F.col("layout")) * _to_decimal(powers[F.col("shift")])
            ).alias("layout"),
        )
    )
    return fragments.join(hot_keys, "anchor", "anti").unionByName(windows)


def _search(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Find the maximal repeats in each anchor's fragments, keyed by first occurrence."""
    distinct = fragments.groupBy("anchor", "bytes", "lead").agg(
        F.sum(F.size("starts")).alias("count"),
        _decimal_to_signed_int64(F.sum(_to_decimal(F.col("layout")))).alias("layout"),
        F.min(F.struct(*KEY, F.col("starts")[0].alias("start"))).alias("first"),
    )
    by_anchor = distinct.repartition("anchor").sortWithinPartitions("anchor")
    flat = by_anchor.select(
        "anchor", _fragment_id(), "bytes", "lead", "count", "layout", "first.*"
    )
    return map_rows(
        flat, partial(_find_repeat_groups, min_bytes=min_bytes), _GROUP_SCHEMA
    )


def _find_repeat_groups(fragments: Iterable[tuple], min_bytes: int) -> Iterator[tuple]:
    """Yield repeat groups. Repeats nest, so ``is_cut`` skips members a longer repeat removes."""
    powers = [pow(_RADIX, offset, _MODULUS) for offset in range(min_bytes)]
    inverse_radix = np.uint64(pow(_RADIX, -1, _MODULUS))
    for anchor, rows in groupby(fragments, itemgetter(0)):
        _, ids, strings, leads, counts, layouts, orders, versions, starts = zip(*rows)
        repeats = anchored_repeats(strings, leads, counts, min_bytes)
        removed_ends = [0] * len(ids)
        for lead, length, members in sorted(repeats, reverse=True):
            offsets = [leads[i] - lead for i in members]
            locations = list(zip(members, offsets))
            occurrences = (
                (orders[i], versions[i], starts[i] + pos, i) for i, pos in locations
            )
            *key, start, first_idx = min(occurrences)
            is_cut = []
            for i, pos in locations:
                if i == first_idx:
                    is_cut.append(counts[i] > 1 and length == len(strings[i]))
                else:
                    is_cut.append(pos + length > removed_ends[i])
                    removed_ends[i] = max(removed_ends[i], pos + length)
            layout = sum(layouts[i] * powers[pos] for i, pos in locations)
            layout *= int(np.power(inverse_radix, start))
            yield (
                *(
                    *key,
                    start,
                    start + length,
                    sum(counts[i] for i in members),
                    _to_signed_int64(layout),
                ),
                *(anchor, [ids[i] for i in members], offsets, is_cut),
            )


def _fragment_id() -> Column:
    return F.xxhash64("bytes").alias("fragment_id")


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    # Only strings can be concatenated in linear time; the casts preserve the raw bytes.
    segments = F.zip_with(
        starts, ends, lambda a, b: F.substring(text, a + 1, b - a).cast("string")
    )
    return F.array_join(segments, "").cast("binary")


def _to_signed_int64(value: int) -> int:
    return (value + _MODULUS // 2) % _MODULUS - _MODULUS // 2


def _to_decimal(value: Column) -> Column:
    return value.cast("decimal(19, 0)")


def _decimal_to_signed_int64(value: Column) -> Column:
    """Wrap a decimal column to signed 64-bit integers, like ``_to_signed_int64``."""
    modulus, half = (
        F.lit(str(n)).cast("decimal(20, 0)") for n in (_MODULUS, _MODULUS // 2)
    )
    return (F.pmod(value + half, modulus) - half).cast("long")
