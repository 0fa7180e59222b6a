"""Search all earlier documents for near-duplicate passages that are not yet covered.

1. Treat every short word n-gram as a seed, and count all seeds.
2. Select uncovered seeds in each document as *probes*, skipping the most frequent as long as every
   possible passage still contains a probe. Most documents share too few seeds to need any.
3. Drop probes in the earliest document containing their seed, since they have no source. This
   eliminates most probes.
4. Align each probe with its *holders* (occurrences of its seed in earlier documents), oldest first,
   until one yields a passage. Holders are deduplicated by excerpt, and the probes of a hot seed are
   spread across tasks in salt buckets (*stripes*). Within a task, a ``RunIndex`` finds the holders
   that share more than a boilerplate line with a probe. Lines too long for this filter still have
   quadratic cost if they appear in many documents with different context. Excerpts can be many
   times larger than the corpus, so they are shuffled in size-bounded passes (*waves*).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import map_rows, counts_to_offsets, ranges
from barlake.llm.documents import KEY, KEY_SCHEMA, doc_id_from_order
from barlake.llm.fingerprints import ngram_hashes, word_hashes
from barlake.llm.key_counts import CountLookup, describe_with_counts
from barlake.llm.run_index import RunIndex
from barlake.llm.seed_extension import PassageRule
from barlake.llm.staging import (
    MaterializeFn,
    WaveRunner,
    join_summary,
    stage,
    temporary_stages,
)

_OCCURRENCE_SCHEMA = (
    f"{KEY_SCHEMA}, start array<int>, seed array<long>, before array<int>"
)
_PROBE_SCHEMA = f"{_OCCURRENCE_SCHEMA}, load array<int>, others array<long>"
_EXCERPT_SCHEMA = (
    f"seed long, stripe long, is_holder boolean, {KEY_SCHEMA}, start int, before int"
)
_PASSAGE_SCHEMA = (
    f"{KEY_SCHEMA}, start int, end int, source_id long, source_start int, source_end int, "
    "n_edits int"
)
_CODE_DTYPE = np.dtype("<u4")
# Reserved sentinel codes that pad holder and probe excerpts beyond the text boundaries.
_NO_SOURCE_WORD, _NO_WORD = 0, 1
_PROBES_PER_STRIPE = 8192
_PROBES_AT_ONCE = 512
_SEEDS_PER_SITE = 4
_MAX_FILTER_CELLS = 1 << 21
_HOLDERS_PER_BATCH = 64
_TEXTS_PER_BATCH = 512
_EXCERPTS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 4096
# Below this count or fraction of pairs, aligning directly is faster than prefiltering.
_PREFILTER_MIN_PAIRS = 256
_PREFILTER_MIN_FRACTION = 0.125
_INDEX_MIN_PROBES = 12
_WAVE_BYTES_PER_WORD = 10
_MIN_WAVE_BYTES = 128 << 20
_BYTES_PER_SEED = 24


@dataclass(slots=True)
class _Excerpt:
    doc_order: int
    doc_version: int
    start: int
    before: int
    words: bytes
    # Set once a probe matches a passage: its words from the seed through the first uncovered word.
    to_share: bytes = b""

    def has(self, words: bytes, offset: int) -> bool:
        return self.words.startswith(words, offset) and offset + len(words) < len(
            self.words
        )


@dataclass(frozen=True)
class HolderSearch:
    """Find the remaining passages, regardless of which documents first contained their seeds."""

    rule: PassageRule

    def find(self, docs: DataFrame, known_passages: DataFrame) -> DataFrame:
        """Return additional passages with the same schema as ``known_passages``.

        If a passage's exactly matching seeds contain words not covered by ``known_passages``, a
        passage through one of those seeds is returned. Passages longer than ``rule.longest`` are
        returned as overlapping segments. ``known_passages`` must cover all exact matches of
        ``min_words``.
        """
        spark = docs.sparkSession
        schema = "codes binary, levels binary"
        with temporary_stages(spark) as store_input:
            with temporary_stages(spark) as store:
                encoded = describe_with_counts(docs, self._keys, self._describe, schema)
                texts = store(encoded.drop("n_rows").dropna(), "words")
                n_words = _sum_column(texts, F.length("levels"))
                wave_runner = WaveRunner(
                    max(_WAVE_BYTES_PER_WORD * n_words, _MIN_WAVE_BYTES)
                )
                search_input = store_input(
                    self._with_places(texts, known_passages, wave_runner, store), "work"
                )
            n_excerpts = _sum_column(
                search_input.select(F.inline("places")), F.col("n_stripes")
            )
            passages = wave_runner.run(
                partial(self._search, search_input), n_excerpts * self._excerpt_bytes
            )
        return passages.withColumn("source_id", doc_id_from_order(F.col("source_id")))

    def _with_places(
        self,
        texts: DataFrame,
        known_passages: DataFrame,
        wave_runner: WaveRunner,
        store: MaterializeFn,
    ) -> DataFrame:
        """Inner join each document's word codes with its seed occurrences to compare (``places``)."""
        spans = known_passages.groupBy(*KEY).agg(
            F.collect_list(F.array("start", "end", "n_edits"))
        )
        with_spans = join_summary(texts, spans.toDF(*KEY, "cuts"), KEY, "left", store)
        doc_probes = store(map_rows(with_spans, self._probes, _PROBE_SCHEMA), "picked")
        all_probes = _explode_occurrences(doc_probes.drop("others"))
        earlier_seeds = _find_earlier_seeds(doc_probes, wave_runner, store)
        probes = store(all_probes.join(earlier_seeds, "seed", "semi"), "probes")
        find_shared = partial(self._shared, _build_bloom_filter(probes))
        shared = _explode_occurrences(
            map_rows(texts, find_shared, f"{_OCCURRENCE_SCHEMA}, excerpt array<long>")
        )
        occurrences = store(_places_to_compare(probes, shared), "places")
        return texts.select(*KEY, "codes").join(occurrences, list(KEY))

    def _search(self, search_input: DataFrame, wave: int, n_waves: int) -> DataFrame:
        """Find the passages in one wave. Each seed's stripes are assigned to waves round-robin."""
        extract_excerpts = partial(self._excerpts, wave, n_waves)
        excerpts = search_input.mapInArrow(
            extract_excerpts, f"site int, {_EXCERPT_SCHEMA}, words binary"
        )
        # Small partitions can produce many pairs, so they must not be coalesced by size.
        n_partitions = int(
            search_input.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = excerpts.repartition(n_partitions, "site", "stripe").drop("site")
        ordered = partitioned.sortWithinPartitions(
            "seed", "stripe", "is_holder", *KEY, "start"
        )
        return stage(map_rows(ordered, self._align, _PASSAGE_SCHEMA), "found")

    def _keys(self, text: bytes) -> np.ndarray:
        return _hash_word_ngrams(_encode_words(text), self.rule.seed_words)

    def _describe(
        self, text: bytes, lookup_counts: CountLookup
    ) -> tuple[bytes | None, bytes | None]:
        """Return word codes and seed frequency levels, ``ceil(log4(count))``, if any seed repeats."""
        codes = _encode_words(text)
        counts = lookup_counts(_hash_word_ngrams(codes, self.rule.seed_words))
        levels = np.ceil(np.log2(counts) / 2).astype(np.uint8)
        return (codes.tobytes(), levels.tobytes()) if levels.any() else (None, None)

    def _probes(self, documents: Iterable[tuple]) -> Iterator[tuple]:
        """Select the probes for each document.

        ``before`` holds the preceding word for probes that directly follow another probe. A probe
        that starts half a passage of probes may be compared with every holder, so it gets a higher
        ``load``. ``others`` lists the remaining shared seeds, excluding those in exact duplicates.
        """
        n_words = self.rule.seed_words
        for *key, code_bytes, levels, known_spans in documents:
            codes = np.frombuffer(code_bytes, _CODE_DTYPE)
            levels = np.frombuffer(levels, np.uint8)
            covered = np.zeros(len(codes), int)
            may_be_first = levels > 0
            for start, end, n_edits in known_spans or []:
                covered[start:end] = 1
                if not n_edits:
                    may_be_first[start : end - n_words + 1] = False
            skipped = np.convolve(covered, np.ones(n_words, int), "valid") == n_words
            skipped, levels = skipped & (levels > 0), levels * ~skipped
            for level in np.unique(levels[levels > 0])[::-1]:
                at_level = levels == level
                skipped |= at_level & ~self.rule.may_be_in_passage(skipped | at_level)
            starts = np.flatnonzero((levels > 0) & ~skipped)
            may_be_first[starts] = False
            other_seeds = _hash_word_ngrams(codes, n_words)[may_be_first].view(np.int64)
            if len(starts):
                before = np.where(
                    np.diff(starts, prepend=-2) == 1, codes[starts - 1], _NO_WORD
                )
                is_long = np.isin(starts + self.rule.min_words // 2 - n_words, starts)
                loads = np.where(is_long, _PROBES_PER_STRIPE // _PROBES_AT_ONCE, 1)
                yield *key, *self._places(codes, starts, before), loads.astype(
                    np.int32
                ), other_seeds
            elif len(other_seeds):
                yield *key, [], [], [], [], other_seeds

    def _shared(
        self, bloom_filter: Broadcast, documents: Iterable[tuple]
    ) -> Iterator[tuple]:
        """Yield each text's seeds that pass the filter, with preceding words and excerpt hashes."""
        for *key, code_bytes, levels in documents:
            codes = np.frombuffer(code_bytes, _CODE_DTYPE)
            starts = np.flatnonzero(np.frombuffer(levels, np.uint8))
            seeds = _hash_word_ngrams(codes, self.rule.seed_words)[starts]
            starts = starts[_bloom_might_contain(bloom_filter.value, seeds)]
            if not len(starts):
                continue
            before = np.where(starts > 0, codes[starts - 1], _NO_SOURCE_WORD)
            padded = np.frombuffer(
                self._padded(code_bytes, _NO_SOURCE_WORD), _CODE_DTYPE
            )
            excerpt_hashes = _hash_word_ngrams(
                padded, self.rule.longest + self.rule.reach
            )[starts]
            yield *key, *self._places(codes, starts, before), excerpt_hashes.view(
                np.int64
            )

    def _places(
        self, codes: np.ndarray, starts: np.ndarray, before: np.ndarray
    ) -> tuple:
        seeds = _hash_word_ngrams(codes, self.rule.seed_words)[starts]
        return starts.astype(np.int32), seeds.view(np.int64), before.view(np.int32)

    def _padded(self, code_bytes: bytes, pad_code: int) -> bytes:
        padding = pad_code.to_bytes(_CODE_DTYPE.itemsize, "little") * self.rule.reach
        return padding + code_bytes + padding

    def _excerpts(
        self, wave: int, n_waves: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the excerpt around each seed occurrence, once per assigned stripe in this wave."""
        for batch in batches:
            for offset in range(0, len(batch), _TEXTS_PER_BATCH):
                yield from self._cut_out(
                    batch.slice(offset, _TEXTS_PER_BATCH), wave, n_waves
                )

    def _cut_out(
        self, texts: pa.RecordBatch, wave: int, n_waves: int
    ) -> Iterator[pa.RecordBatch]:
        site, seed, first_stripe, n_stripes, is_holder, start, before = (
            field.to_numpy(zero_copy_only=False)
            for field in texts["places"].flatten().flatten()
        )
        text_indices = np.arange(len(texts)).repeat(texts["places"].value_lengths())
        stripe_offset = (wave - site % n_waves - first_stripe) % n_waves
        n_replicas = (n_stripes - stripe_offset + n_waves - 1) // n_waves
        occurrence_indices = np.arange(len(seed)).repeat(n_replicas)
        stripes = ranges(first_stripe + stripe_offset, n_replicas, n_waves)

        code_bytes = texts["codes"].to_pylist()
        n_bytes = self._excerpt_bytes
        padded = [
            self._padded(codes, pad_code)
            for codes in code_bytes
            for pad_code in (_NO_WORD, _NO_SOURCE_WORD)
        ]
        windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), n_bytes
        )
        offsets = (
            counts_to_offsets([*map(len, padded)])[2 * text_indices + is_holder]
            + _CODE_DTYPE.itemsize * start
        )
        for batch_start in range(0, len(occurrence_indices), _EXCERPTS_PER_BATCH):
            batch_indices = occurrence_indices[
                batch_start : batch_start + _EXCERPTS_PER_BATCH
            ]
            words = pa.py_buffer(windows[offsets[batch_indices]])
            excerpts = pa.Array.from_buffers(
                pa.binary(n_bytes), len(batch_indices), [None, words]
            )
            yield pa.record_batch(
                {
                    "site": site[batch_indices],
                    "seed": seed[batch_indices],
                    "stripe": stripes[batch_start : batch_start + len(batch_indices)],
                    "is_holder": is_holder[batch_indices],
                    **{
                        name: texts[name].take(text_indices[batch_indices])
                        for name in KEY
                    },
                    "start": start[batch_indices],
                    "before": before[batch_indices],
                    "words": excerpts.cast(pa.binary()),
                }
            )

    def _align(self, excerpts: Iterable[tuple]) -> Iterator[tuple]:
        candidates = _coalesce_pair_batches(
            _select_pairs_to_align(excerpts, self.rule, self._seed_offset)
        )
        for probes, holders, pairs in _coalesce_pair_batches(self._hopeful(candidates)):
            for batch in _split_pair_batches(pairs):
                yield from self._passages(probes, holders, batch)

    def _hopeful(
        self, candidates: Iterable[tuple]
    ) -> Iterator[tuple[list, list, np.ndarray]]:
        """Prefilter candidate pairs, preserving their order, and drop unreferenced excerpts."""
        for probes, holders, pairs in candidates:
            prefilter = partial(
                self.rule.hopeful, _as_matrix(probes), _as_matrix(holders)
            )
            pairs = np.hstack(
                [prefilter(batch) for batch in _split_pair_batches(pairs)]
            )
            if pairs.size:
                targets, target_inverse = np.unique(pairs[0], return_inverse=True)
                sources, source_inverse = np.unique(pairs[1], return_inverse=True)
                reindexed_pairs = np.array([target_inverse, source_inverse])
                yield [probes[i] for i in targets], [
                    holders[i] for i in sources
                ], reindexed_pairs

    def _passages(
        self, probes: list[_Excerpt], holders: list[_Excerpt], pairs: np.ndarray
    ) -> Iterator[tuple]:
        def should_align(target: int, source: int) -> bool:
            return holders[source].has(probes[target].to_share, self._seed_offset)

        alignments = self.rule.passages(
            _as_matrix(probes), _as_matrix(holders), pairs, should_align
        )
        for target, source, alignment in alignments:
            probe, holder = probes[target], holders[source]
            probe.to_share = probe.words[self._seed_offset :][
                : _CODE_DTYPE.itemsize * (alignment.end + 1)
            ]
            yield (
                *(probe.doc_order, probe.doc_version),
                *(
                    probe.start + alignment.start,
                    probe.start + alignment.end,
                    holder.doc_order,
                ),
                *(
                    holder.start + alignment.source_start,
                    holder.start + alignment.source_end,
                    alignment.n_edits,
                ),
            )

    @property
    def _seed_offset(self) -> int:
        return _CODE_DTYPE.itemsize * self.rule.reach

    @property
    def _excerpt_bytes(self) -> int:
        return _CODE_DTYPE.itemsize * (self.rule.longest + self.rule.reach)


def _find_earlier_seeds(
    doc_probes: DataFrame, wave_runner: WaveRunner, store: MaterializeFn
) -> DataFrame:
    """Return the seeds that may occur in a document earlier than one of their probes.

    Only ids are compared, to keep the rows narrow, so texts that share an id keep all their probes.
    """
    order = F.col("doc_order")
    probes = doc_probes.select(
        F.explode("seed").alias("seed"), order, order.alias("asking")
    )
    occurrences = probes.union(
        doc_probes.select(F.explode("others"), order, F.lit(None))
    )

    def find_seeds_in_wave(wave: int, n_waves: int) -> DataFrame:
        seeds = occurrences.filter(F.pmod("seed", F.lit(n_waves)) == wave).groupBy(
            "seed"
        )
        flagged = seeds.agg((F.min(order) < F.max("asking")).alias("is_earlier"))
        return store(flagged.filter("is_earlier").select("seed"), "contested")

    n_seeds = _sum_column(doc_probes, F.size("start") + F.size("others"))
    duplicate_ids = doc_probes.groupBy(order).count().filter(F.col("count") > 1)
    tied_docs = join_summary(doc_probes, duplicate_ids, ["doc_order"], "semi", store)
    tied_seeds = store(
        tied_docs.select(F.explode("seed").alias("seed")).distinct(), "undecided"
    )
    return wave_runner.run(find_seeds_in_wave, _BYTES_PER_SEED * n_seeds).union(
        tied_seeds
    )


def _build_bloom_filter(probes: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter (at most 16 MB) to drop most seeds with no probe before the join."""
    n_cells = min(probes.count() // 2 + 1, _MAX_FILTER_CELLS)
    cell = (F.shiftrightunsigned("seed", 6) % n_cells).alias("cell")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("seed", 64).cast("int")
    )
    nonzero_cells = probes.groupBy(cell).agg(F.bit_or(bit).alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return probes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _bloom_might_contain(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return ((cells[(seeds >> 6) % len(cells)] >> (seeds & 63)) & 1).astype(bool)


def _places_to_compare(probes: DataFrame, shared: DataFrame) -> DataFrame:
    """Collect, per document, probes with an earlier holder and the deduplicated holders they need.

    Each occurrence is replicated to ``n_stripes`` stripes starting at ``stripe``. Probes that follow
    a seed's most common preceding word by load (``usual``) go to its last stripes, which holders
    with the same preceding word can skip. Seeds whose last probes are adjacent share a ``site``
    partition key in small groups: their excerpts mostly overlap, so they compress well.
    """
    key, before = F.struct(*KEY), F.col("before")
    loads = probes.groupBy("seed", before).agg(
        F.max(F.struct(*KEY, "start")).alias("last"), F.sum("load").alias("load")
    )
    usual = F.max(F.when(before != _NO_WORD, F.struct("load", before)))
    usual_load = F.coalesce(usual["load"], F.lit(0))
    last_probe = F.max("last")
    seed_stats = loads.groupBy("seed").agg(
        last_probe.dropFields("start").alias("last"),
        F.hash(
            last_probe.dropFields("start"),
            F.floor(last_probe["start"] / _SEEDS_PER_SITE),
        ).alias("site"),
        usual["before"].alias("usual"),
        F.ceil(usual_load / _PROBES_PER_STRIPE).alias("n_usual"),
        F.ceil((F.sum("load") - usual_load) / _PROBES_PER_STRIPE).alias("n_other"),
    )
    stripe_cols = ["seed", "site", "usual", "n_usual", "n_other"]
    n_usual = F.col("n_usual")
    n_other = F.col("n_other")
    is_usual = before == F.col("usual")
    n_stripes = F.when(is_usual, n_other).otherwise(n_other + n_usual)
    candidates = join_summary(shared, seed_stats, ["seed"]).filter(
        (key < F.col("last")) & (n_stripes > 0)
    )
    deduplicated = candidates.groupBy(*stripe_cols, "before", "excerpt").agg(
        F.min(F.struct(*KEY, "start")).alias("first")
    )
    holders = stage(deduplicated.select(*stripe_cols, "before", "first.*"), "holders")
    earliest_holders = holders.groupBy(*stripe_cols).agg(F.min(key).alias("first"))
    matched_probes = join_summary(probes, earliest_holders, ["seed"]).filter(
        key > F.col("first")
    )

    def to_occurrences(
        df: DataFrame, is_holder: bool, stripe: Column, n_stripes: Column
    ) -> DataFrame:
        stripe_fields = stripe.cast("long").alias("stripe"), n_stripes.cast(
            "long"
        ).alias("n_stripes")
        holder_flag = F.lit(is_holder).alias("is_holder")
        occurrence = F.struct(
            "site", "seed", *stripe_fields, holder_flag, "start", before
        )
        return df.select(*KEY, occurrence.alias("place"))

    salt = F.xxhash64(*KEY, "start")
    probe_stripe = F.when(is_usual, n_other + F.pmod(salt, n_usual)).otherwise(
        F.pmod(salt, n_other)
    )
    occurrences = to_occurrences(matched_probes, False, probe_stripe, F.lit(1)).union(
        to_occurrences(holders, True, F.lit(0), n_stripes)
    )
    return occurrences.groupBy(*KEY).agg(F.collect_list("place").alias("places"))


def _select_pairs_to_align(
    excerpts: Iterable[tuple], rule: PassageRule, seed_offset: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Yield batches of probes and holders from each stripe, with the index pairs to align.

    When a holder shares consecutive probes, only the first is aligned. A probe that already has a
    passage is therefore still compared with holders that match it beyond the end of that passage.
    """

    def to_columns(batch: list[_Excerpt]) -> np.ndarray:
        return np.array(
            [
                (excerpt.doc_order, excerpt.doc_version, excerpt.before)
                for excerpt in batch
            ]
        ).T

    for probes, holders, candidate_mask in _generate_candidate_pairs(excerpts, rule):
        (order, version, before), holder_cols = (
            to_columns(probes),
            to_columns(holders)[:, :, None],
        )
        is_later = (order > holder_cols[0]) | (
            (order == holder_cols[0]) & (version > holder_cols[1])
        )
        matches_by_prefix = {
            words: np.array([holder.has(words, seed_offset) for holder in holders])
            for words in {probe.to_share for probe in probes}
        }
        should_align = np.array(
            [matches_by_prefix[probe.to_share] for probe in probes]
        ).T
        should_align = (
            should_align & candidate_mask & is_later & (before != holder_cols[2])
        )
        probe_mask = should_align.any(axis=0)
        n_comparisons = probe_mask.sum() * len(holders)
        if should_align.sum() >= max(
            _PREFILTER_MIN_PAIRS, _PREFILTER_MIN_FRACTION * n_comparisons
        ):
            targets = _as_matrix(probes)[probe_mask]
            should_align[:, probe_mask] &= rule.may_align(
                targets, _as_matrix(holders)
            ).T
        if (probe_mask := should_align.any(axis=0)).any():
            pairs = np.array(np.nonzero(should_align[:, probe_mask])[::-1])
            yield list(compress(probes, probe_mask)), holders, pairs


def _generate_candidate_pairs(
    excerpts: Iterable[tuple], rule: PassageRule
) -> Iterator[tuple]:
    """Yield probe and holder batches per stripe, with a mask of pairs not pruned by an index."""
    for _, stripe in groupby(excerpts, itemgetter(0, 1)):
        indexes, unindexed_probes = [], []
        for is_holder, rows in groupby(stripe, itemgetter(2)):
            group_excerpts = (_Excerpt(*row[3:]) for row in rows)
            if not is_holder:
                indexes, unindexed_probes = _build_probe_indexes(
                    list(group_excerpts), rule
                )
                continue
            for holders in batched(group_excerpts, _HOLDERS_PER_BATCH):
                for probes, index in indexes:
                    targets, candidate_mask = index.may_align(_as_matrix(holders))
                    for offset in range(0, len(targets), _PROBES_AT_ONCE):
                        batch = slice(offset, offset + _PROBES_AT_ONCE)
                        yield [
                            probes[i] for i in targets[batch]
                        ], holders, candidate_mask[:, batch]
                for probes in batched(unindexed_probes, _PROBES_AT_ONCE):
                    yield probes, holders, True


def _build_probe_indexes(
    probes: list[_Excerpt], rule: PassageRule
) -> tuple[list[tuple], list[_Excerpt]]:
    """Return ``(probes, index)`` pairs of decreasing n-gram size, and the unindexed probes."""
    indexes = []
    for ngram_size in (rule.seed_words - 1, rule.seed_words - 2):
        if ngram_size > 0 and len(probes) >= _INDEX_MIN_PROBES:
            index = RunIndex(rule, _as_matrix(probes), ngram_size, _NO_WORD)
            if index.covers.any():
                indexes.append((probes, index))
            probes = list(compress(probes, ~index.covers))
    return indexes, probes


def _coalesce_pair_batches(
    batches: Iterable[tuple],
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Combine pairs from multiple seeds into larger batches, since most seeds have only a few."""
    probes, holders, pairs, n_pairs = [], [], [], 0
    for batch_probes, batch_holders, batch_pairs in batches:
        pairs.append(batch_pairs + [[len(probes)], [len(holders)]])
        probes += batch_probes
        holders += batch_holders
        n_pairs += batch_pairs.shape[1]
        if max(n_pairs, len(probes), len(holders)) >= _PAIRS_PER_BATCH:
            yield probes, holders, np.hstack(pairs)
            probes, holders, pairs, n_pairs = [], [], [], 0
    if pairs:
        yield probes, holders, np.hstack(pairs)


def _split_pair_batches(pairs: np.ndarray) -> list[np.ndarray]:
    return np.array_split(pairs, max(pairs.shape[1] // _PAIRS_PER_BATCH, 1), axis=1)


def _as_matrix(excerpts: list[_Excerpt]) -> np.ndarray:
    words = np.frombuffer(b"".join(excerpt.words for excerpt in excerpts), _CODE_DTYPE)
    return words.reshape(len(excerpts), -1)


def _explode_occurrences(df: DataFrame) -> DataFrame:
    return df.select(*KEY, F.inline(F.arrays_zip(*df.drop(*KEY).columns)))


def _sum_column(df: DataFrame, amount: Column) -> int:
    return df.agg(F.sum(amount)).first()[0] or 0


def _encode_words(text: bytes) -> np.ndarray:
    return np.maximum(word_hashes(text).astype(_CODE_DTYPE), _NO_WORD + 1)


def _hash_word_ngrams(codes: np.ndarray, n_words: int) -> np.ndarray:
    return ngram_hashes(codes * np.uint64(2**32 + 1), n_words)
