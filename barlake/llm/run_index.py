"""N-gram count filtering to find candidate pairs among one seed's excerpts without a cross join.

One edit changes at most n word n-grams, so a passage preserves a known minimum number of its
n-grams (Jokinen and Ukkonen, 1991). Frequent n-grams, such as those in boilerplate lines, are
assumed to match. A source is a candidate only if it matches enough of the remaining n-grams.
"""

from itertools import pairwise

import numpy as np

from barlake.llm.batches import ranges, run_starts
from barlake.llm.fingerprints import ngram_hashes
from barlake.llm.seed_extension import PassageRule

_COMMON_RUN_FRACTION = 0.25
_HITS_PER_BATCH = 1 << 19
_EPSILON = 1e-6


class RunIndex:
    """Inverted index of the infrequent word n-grams in target excerpts, one excerpt per row.

    ``padding`` must differ from every word. ``covers`` is a mask of the targets the index can
    filter: those with too few frequent n-grams to form a passage from those alone.
    """

    def __init__(
        self, rule: PassageRule, targets: np.ndarray, ngram_size: int, padding: int
    ):
        self.run_words = ngram_size
        self.band = len(rule.words_needed) - 1
        ngrams = self._runs(targets)
        is_word = targets != padding
        width = ngrams.shape[1]
        positions = np.flatnonzero(is_word[:, :width] & is_word[:, -width:]).astype(
            np.int32
        )
        positions = positions[ngrams.take(positions).argsort()]
        freqs = np.diff(run_starts(ngrams.take(positions)), append=len(positions))
        is_common = np.zeros(ngrams.shape, bool)
        is_common.put(
            positions,
            (freqs > max(_COMMON_RUN_FRACTION * len(targets), 1)).repeat(freqs),
        )
        min_hits = self._hits_needed(rule, is_common)
        self.covers = min_hits[:, 0] > 0

        positions = positions[(self.covers[:, None] & ~is_common).take(positions)]
        self.targets, self.starts = np.divmod(positions, width)
        # An n-gram far from the seed occurs only in long passages, which require more hits.
        spans = np.maximum(
            rule.longest - self.starts, self.starts + ngram_size - rule.reach
        )
        self.needed = min_hits[self.targets, (spans - rule.min_words).clip(0)]
        posting_starts = run_starts(ngrams.take(positions))
        self.hashes = np.append(ngrams.take(positions[posting_starts]), ~np.uint64(0))
        self.offsets = np.append(posting_starts, [len(positions)] * 2).astype(np.int32)

    def may_align(self, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the covered targets that may align, and a source-by-target candidate mask."""
        ngrams = self._runs(sources)
        slots = self.hashes.searchsorted(ngrams)
        posting_starts = self.offsets[slots]
        counts = (self.offsets[slots + 1] - posting_starts) * (
            self.hashes[slots] == ngrams
        )
        batch_starts = run_starts(counts.sum(axis=1).cumsum() // _HITS_PER_BATCH)
        source_ids, positions = np.indices(ngrams.shape, np.int32)
        pairs = []
        for start, end in pairwise([*batch_starts, len(sources)]):
            n_hits = counts[start:end].ravel()
            hits = ranges(posting_starts[start:end].ravel(), n_hits)
            in_band = (
                np.abs(self.starts[hits] - positions[start:end].repeat(n_hits))
                <= self.band
            )
            hits = hits[in_band]
            source = source_ids[start:end].repeat(n_hits)[in_band]
            keys, pair = np.unique(
                self.targets[hits] * len(sources) + source, return_inverse=True
            )
            pairs.append(keys[np.bincount(pair, 1 / self.needed[hits]) >= 1 - _EPSILON])
        target, source = np.divmod(np.concatenate(pairs), len(sources))
        targets, column = np.unique(target, return_inverse=True)
        is_candidate = np.zeros((len(sources), len(targets)), bool)
        is_candidate[source, column] = True
        return targets, is_candidate

    def _runs(self, excerpts: np.ndarray) -> np.ndarray:
        ngrams = ngram_hashes(excerpts.T * np.uint64(2**32 + 1), self.run_words)
        return np.ascontiguousarray(ngrams.T)

    def _hits_needed(self, rule: PassageRule, is_common: np.ndarray) -> np.ndarray:
        """Return the infrequent n-gram hits required per target and minimum passage length."""
        lengths = np.arange(rule.min_words, rule.longest + 1)
        n_ngrams = lengths - self.run_words + 1
        n_edits = rule.words_needed.searchsorted(lengths, "right") - 1
        prefix_sums = np.pad(is_common.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
        n_common = (
            prefix_sums[:, rule.reach + n_ngrams]
            - prefix_sums[:, rule.longest - lengths]
        )
        min_hits = (n_ngrams - self.run_words * n_edits).astype(np.int32) - n_common
        return np.minimum.accumulate(min_hits[:, ::-1], axis=1)[:, ::-1]
