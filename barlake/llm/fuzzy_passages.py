"""Remove near-duplicate passages that already appear in an earlier document.

1. Select *seeds*: word n-grams chosen by winnowing, which selects consistently across documents.
2. Join each occurrence of a shared seed to the earliest document containing it. A passage in a
   million documents thus produces a million pairs rather than a quadratic number.
3. Chain the matches of each document pair in order, with a gap penalty.
4. Align the words along each chain, and keep alignments that meet the length and identity limits.
5. Handle passages whose parts first appeared in different documents. The few uncovered windows
   whose seeds all appeared earlier are matched exactly against every document that contains their
   newest seed.
6. The steps above find most duplicates cheaply. ``HolderSearch`` aligns the remaining words against
   all earlier candidate sources, using seeds short enough that every passage contains one.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import map_rows, counts_to_offsets, run_starts
from barlake.llm.chaining import (
    MAX_EXTENSION_WORDS,
    align_chain,
    collinear_chains,
    merge_seeds,
)
from barlake.llm.documents import (
    KEY,
    KEY_SCHEMA,
    doc_id_from_order,
    document_key,
    text_or_empty,
)
from barlake.llm.fingerprints import minimizers, ngram_hashes, word_hashes
from barlake.llm.holder_search import HolderSearch
from barlake.llm.key_counts import CountLookup, describe_with_counts
from barlake.llm.seed_extension import PassageRule
from barlake.llm.spans import merge_overlaps
from barlake.llm.staging import MaterializeFn, join_summary, stage, temporary_stages

_SOURCE_KEY = ("source_order", "source_version")
_SEED_SCHEMA = "seed array<long>, starts array<array<int>>, codes binary"
_CHAIN_SCHEMA = (
    f"{KEY_SCHEMA}, source_order long, source_version long, "
    "excerpt_start int, excerpt_words int, anchors binary"
)
_PASSAGES_FIELD = (
    "passages array<struct<start: int, end: int, source_id: long, source_start: int, "
    "source_end: int, n_edits: int>>"
)
_WINDOW_SCHEMA = f"{KEY_SCHEMA}, start array<int>, window array<long>"
_RESULT_SCHEMA = f"doc_order long, n_words long, n_removed long, n_spans long, {_PASSAGES_FIELD}, text string"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
# Words are passed between stages as hash codes of this dtype.
_CODE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PassageFinder:
    """Find passages of ``min_words`` or more, with at most ``1 - min_identity`` edits per word.

    Every exact match of ``min_words`` is removed in full, and every passage that satisfies
    ``PassageRule`` is detected regardless of where its edits are. ``seed_words`` and
    ``seed_window`` tune the fast first pass, which selects one seed from every ``seed_window``
    consecutive n-grams of ``seed_words`` words. Text is split on ASCII whitespace, and only A to Z
    are lowercased.

    Texts of any length are processed in full, and null text is treated as empty. Sources precede
    their duplicates in id order (nulls last); repeats within a document are kept. Rows with the same
    id and text count as one document. Empty input gives empty output, and other columns are ignored.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_window: int = 8

    def __post_init__(self) -> None:
        if self.min_words < self.seed_words + 3 * self.seed_window:
            raise ValueError("min_words must be at least seed_words + 3 * seed_window")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per passage with KEY, word offsets ``[start, end)`` and its source.

        The source columns are ``source_id``, ``source_start`` and ``source_end``. ``n_edits`` is
        the number of edits between the passage and its source.
        """
        with temporary_stages(docs.sparkSession) as store:
            doc_seeds = describe_with_counts(
                docs, self._seed_hashes, self._share, _SEED_SCHEMA
            )
            staged_seeds = store(doc_seeds, "seeds")
            seeds = staged_seeds.select(*KEY, F.inline(F.arrays_zip("seed", "starts")))
            codes = staged_seeds.select(*KEY, "codes").dropna()
            matches = store(_match_seeds(seeds, store), "matches")
            aligned = store(self._chain_and_align(matches, codes), "aligned")
            passages = aligned.select(*KEY, F.inline("passages"))
            exact_passages = self._exact_runs(aligned, seeds, codes, store)
            known_passages = stage(passages.union(exact_passages), "passages")
        rule = PassageRule(self.min_words, self.min_identity)
        return known_passages.union(HolderSearch(rule).find(docs, known_passages))

    def remove_passages(self, docs: DataFrame) -> DataFrame:
        """Remove the passages that ``find`` detects in the input; the output is not rescanned.

        Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` (words),
        ``n_spans`` (maximal removed spans), ``passages`` and the remaining ``text``.
        """
        passages = self.find(docs)
        passage = F.struct(passages.drop(*KEY).columns)
        doc_passages = passages.groupBy(*KEY).agg(
            F.sort_array(F.collect_set(passage)).alias("passages")
        )
        texts = docs.select(
            *document_key(), text_or_empty().cast("binary").alias("text")
        )
        joined = texts.join(doc_passages, list(KEY), "left").select(
            "doc_order", "text", "passages"
        )
        results = map_rows(joined, _remove_passages, _RESULT_SCHEMA)
        return results.select(
            doc_id_from_order(F.col("doc_order")).alias("doc_id"), *results.columns[1:]
        )

    def _chain_and_align(self, matches: DataFrame, codes: DataFrame) -> DataFrame:
        """Return each document's aligned ``passages`` and candidate windows for exact matching."""
        span = F.array_max("starts") - F.array_min("starts") + self.seed_words
        chains = map_rows(
            matches.filter(3 * span >= self.min_words), self._chains, _CHAIN_SCHEMA
        )
        starts_by_source = F.sort_array(
            F.collect_list(F.struct(*_SOURCE_KEY, "starts"))
        )["starts"]
        matched_starts = matches.groupBy(*KEY).agg(
            F.flatten(starts_by_source).alias("matched")
        )
        joined = matched_starts.join(codes, list(KEY)).join(
            _with_excerpts(chains, codes), list(KEY), "left"
        )
        return map_rows(
            joined,
            self._align,
            f"{_WINDOW_SCHEMA}, seed array<long>, {_PASSAGES_FIELD}",
        )

    def _exact_runs(
        self,
        aligned: DataFrame,
        seeds: DataFrame,
        codes: DataFrame,
        store: MaterializeFn,
    ) -> DataFrame:
        """Find candidate windows that occur in an earlier document and merge them into passages."""
        candidates = aligned.select(
            *KEY, F.inline(F.arrays_zip("start", "window", "seed"))
        )
        seeds_by_doc = seeds.join(candidates.select("seed"), "seed", "semi").groupBy(
            *KEY
        )
        source_docs = seeds_by_doc.agg(F.flatten(F.collect_list("starts"))).join(
            codes, list(KEY)
        )
        windows = map_rows(source_docs, self._windows_around, _WINDOW_SCHEMA)
        exploded = windows.select(*KEY, F.inline(F.arrays_zip("start", "window")))
        earliest = exploded.groupBy("window").agg(
            F.min(F.struct(*KEY, "start")).alias("first")
        )
        earliest = earliest.select("window", "first.*").toDF(
            "window", *_SOURCE_KEY, "source_start"
        )
        with_source = join_summary(candidates, earliest, ["window"], store=store)
        duplicates = _filter_earlier_sources(with_source).withColumns(
            {
                "end": F.col("start") + self.min_words,
                "shift": F.col("source_start") - F.col("start"),
            }
        )
        return merge_overlaps(duplicates, [*KEY, *_SOURCE_KEY, "shift"]).select(
            *(*KEY, "start", "end", doc_id_from_order(F.col("source_order"))),
            *("source_start", F.col("end") + F.col("shift"), F.lit(0)),
        )

    def _seeds(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash_word_ngrams(codes, self.seed_words).view(np.uint64)
        minimizer_positions = minimizers(hashes, self.seed_window)
        starts = minimizer_positions[run_starts(minimizer_positions)]
        return starts, hashes[starts]

    def _seed_hashes(self, text: bytes) -> np.ndarray:
        return self._seeds(word_hashes(text).astype(_CODE_DTYPE))[1]

    def _share(
        self, text: bytes, lookup_counts: CountLookup
    ) -> tuple[list, list, bytes | None]:
        """Return a text's shared seeds, their offsets and its codes, if they span enough words."""
        codes = word_hashes(text).astype(_CODE_DTYPE)
        starts, hashes = self._seeds(codes)
        is_shared = lookup_counts(hashes) > 1
        if (
            not is_shared.any()
            or 3 * (np.ptp(starts[is_shared]) + self.seed_words) < self.min_words
        ):
            return [], [], None
        starts_by_seed = defaultdict(list)
        for seed, start in zip(
            hashes[is_shared].view(np.int64).tolist(), starts[is_shared].tolist()
        ):
            starts_by_seed[seed].append(start)
        return list(starts_by_seed), list(starts_by_seed.values()), codes.tobytes()

    def _chains(self, pairs: Iterable[tuple]) -> Iterator[tuple]:
        for *keys, starts, source_starts in pairs:
            anchors = merge_seeds(zip(starts, source_starts), self.seed_words)
            for _, chain in collinear_chains(anchors, self.seed_words):
                first, last = chain[0], chain[-1]
                if 3 * (last.start + last.length - first.start) >= self.min_words:
                    offset = max(first.source_start - MAX_EXTENSION_WORDS, 0)
                    n_words = (
                        last.source_start + last.length + MAX_EXTENSION_WORDS - offset
                    )
                    relative_anchors = (np.array(chain) - (0, offset, 0)).astype(
                        _CODE_DTYPE
                    )
                    yield *keys, offset, n_words, relative_anchors.tobytes()

    def _align(self, documents: Iterable[tuple]) -> Iterator[tuple]:
        for *key, matched_starts, code_bytes, chains in documents:
            codes = np.frombuffer(code_bytes, _CODE_DTYPE)
            passages = list(self._passages(codes.tolist(), chains)) if chains else []
            starts, seed_starts = self._doubtful_windows(
                matched_starts, _coverage_mask(passages, len(codes))
            )
            windows = (
                _hash_word_ngrams(codes, self.min_words)[starts] if len(starts) else []
            )
            seeds = (
                _hash_word_ngrams(codes, self.seed_words)[seed_starts]
                if len(starts)
                else []
            )
            yield *key, starts.tolist(), windows, seeds, passages

    def _passages(self, target: list[int], chains: Iterable[dict]) -> Iterator[tuple]:
        for chain in chains:
            source = np.frombuffer(chain["excerpt"], _CODE_DTYPE).tolist()
            offset = chain["excerpt_start"]
            anchors = (
                np.frombuffer(chain["anchors"], _CODE_DTYPE).reshape(-1, 3).tolist()
            )
            for alignment in align_chain(target, source, anchors, self.min_identity):
                if alignment.end - alignment.start >= self.min_words:
                    source_span = (
                        offset + alignment.source_start,
                        offset + alignment.source_end,
                    )
                    yield alignment.start, alignment.end, chain[
                        "source_id"
                    ], *source_span, alignment.n_edits

    def _doubtful_windows(
        self, matched_starts: list[int], covered: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of candidate windows for exact matching and of their newest seeds.

        A candidate has at least one uncovered word and a matched seed in every winnowing window.
        ``matched_starts`` is ordered from oldest source to newest. Seeds near a window's edges are
        excluded because winnowing may not select them in another copy of the window.
        """
        recency_rank = np.zeros(len(covered) - self.seed_words + 1, np.uint64)
        recency_rank[matched_starts] = np.arange(1, len(matched_starts) + 1)
        margin = self.seed_window - 1
        n_ngrams = self.min_words - self.seed_words + 1
        unmatched = ~_rolling_any(recency_rank > 0, self.seed_window)
        has_uncovered = _rolling_any(~covered, self.min_words)
        starts = np.flatnonzero(
            has_uncovered & ~_rolling_any(unmatched, n_ngrams - margin)
        )
        return (
            starts,
            minimizers(~(recency_rank << 32), n_ngrams - 2 * margin)[starts + margin],
        )

    def _windows_around(self, documents: Iterable[tuple]) -> Iterator[tuple]:
        for *key, seed_starts, code_bytes in documents:
            codes = np.frombuffer(code_bytes, _CODE_DTYPE)
            is_seed = np.bincount(seed_starts, minlength=len(codes)) > 0
            starts = np.flatnonzero(_rolling_any(is_seed, self.min_words))
            yield *key, starts.astype(np.int32), _hash_word_ngrams(
                codes, self.min_words
            )[starts]


def _match_seeds(seeds: DataFrame, store: MaterializeFn) -> DataFrame:
    """Return matched offsets per document and source, with at most one match per seed occurrence.

    The n-th occurrence of a seed is paired with the n-th in the source, wrapping around if needed.
    """
    earliest = seeds.groupBy("seed").agg(F.min(F.struct(*KEY, "starts")).alias("first"))
    earliest = earliest.select("seed", "first.*").toDF(
        "seed", *_SOURCE_KEY, "in_source"
    )
    with_source = _filter_earlier_sources(
        join_summary(seeds, earliest, ["seed"], store=store)
    )
    exploded = with_source.select("*", F.posexplode("starts").alias("nth", "start"))
    source_start = F.col("in_source")[F.col("nth") % F.size("in_source")].alias(
        "source_start"
    )
    matches = F.collect_list(F.struct("start", source_start))
    return exploded.groupBy(*KEY, *_SOURCE_KEY).agg(
        matches["start"].alias("starts"), matches["source_start"].alias("source_starts")
    )


def _filter_earlier_sources(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.array(*KEY) > F.array(*_SOURCE_KEY))


def _with_excerpts(chains: DataFrame, codes: DataFrame) -> DataFrame:
    """Group chains by document, attaching only the source excerpt each alignment can reach."""
    byte_offset, n_bytes = (
        _CODE_DTYPE.itemsize * F.col(f"excerpt_{suffix}")
        for suffix in ("start", "words")
    )
    chain = F.struct(
        *(
            "excerpt_start",
            "anchors",
            doc_id_from_order(F.col("source_order")).alias("source_id"),
        ),
        F.substring("codes", byte_offset + 1, n_bytes).alias("excerpt"),
    )
    with_source = chains.join(codes.toDF(*_SOURCE_KEY, "codes"), list(_SOURCE_KEY))
    return with_source.groupBy(*KEY).agg(F.collect_list(chain).alias("chains"))


def _remove_passages(documents: Iterable[tuple]) -> Iterator[tuple]:
    for doc_order, text, passage_structs in documents:
        passages = [tuple(passage.values()) for passage in passage_structs or []]
        removed = _coverage_mask(passages, len(text.split()))
        if passages:
            remaining_words = np.array(_WORD_AND_SPACE.findall(text), object)[~removed]
            text = text[: len(text) - len(text.lstrip())] + b"".join(remaining_words)
        n_spans = removed[run_starts(removed)].sum()
        yield doc_order, len(removed), removed.sum(), n_spans, passages, text


def _coverage_mask(passages: Iterable[tuple], n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for start, end, *_ in passages:
        covered[start:end] = True
    return covered


def _hash_word_ngrams(codes: np.ndarray, n_words: int) -> np.ndarray:
    return ngram_hashes(codes * np.uint64(2**32 + 1), n_words).view(np.int64)


def _rolling_any(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of size ``width``."""
    prefix_sums = counts_to_offsets(flags)
    return prefix_sums[width:] > prefix_sums[:-width]
