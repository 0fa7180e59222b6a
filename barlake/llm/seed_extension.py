"""Exact seed extension: check whether a shared n-gram lies in a long, high-identity alignment."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, islice, tee

import numpy as np

from barlake.llm.chaining import Alignment, matched_prefix

_ROWS_PER_STEP = 8
_WORD_BUCKETS = 1 << 13
_MASK_BITS = 64
_POINTS_PER_EDIT = 100
# In floating point, 1 - 0.8 is just under 0.2, which would allow only 9 edits in 50 words.
_EPSILON = 1e-9


@dataclass(frozen=True)
class PassageRule:
    """Passage criteria: at least ``min_words`` words, at most ``1 - min_identity`` edits per word.

    The first and last words must match. Each word scores one point, each edit costs
    ``1 + min_identity``, and trimming either end must not raise the score. This prevents a chance
    match some distance past a shorter duplicate from extending it into a passage.
    """

    min_words: int
    min_identity: float

    @cached_property
    def seed_words(self) -> int:
        """Length of the exact match every passage contains, however its edits are distributed."""
        return min(
            int(n_words) // n_runs
            for n_runs, n_words in enumerate(self.words_needed, 1)
        )

    @cached_property
    def longest(self) -> int:
        """Maximum passage length that needs to be searched.

        A longer passage splits into two parts of at least ``min_words``, one of which is a passage.
        """
        return int((2 * self.min_words - 1) / self.min_identity**2 + _EPSILON)

    @cached_property
    def reach(self) -> int:
        """Number of context words on each side of a seed. Seed and context form an *excerpt*."""
        return self.longest - self.seed_words

    @cached_property
    def words_needed(self) -> np.ndarray:
        """Minimum passage length for each edit count, up to the count allowed at ``longest``."""
        lengths = np.arange(self.min_words, self.longest + 1, dtype=np.int32)
        max_edits = ((1 - self.min_identity) * lengths + _EPSILON).astype(int)
        return lengths[max_edits.searchsorted(np.arange(max_edits[-1] + 1))]

    @cached_property
    def _fewest_seeds(self) -> int:
        """Minimum number of matching seeds in the first ``longest`` words of any passage."""
        n_runs = np.arange(1, len(self.words_needed) + 1)
        return int((self.words_needed - self.seed_words * n_runs).min()) + 1

    def may_be_in_passage(self, may_match: np.ndarray) -> np.ndarray:
        """Return a mask of the seeds that can lie in a passage if only flagged seeds can match.

        Extends greedily: a passage is longest when each edit is deferred to the last word of an
        unflagged seed.
        """
        n_seeds = len(may_match)
        flagged = np.flatnonzero(may_match)
        window_ends = flagged[self._fewest_seeds - 1 :]
        if not (window_ends - flagged[: len(window_ends)] < self.longest).any():
            return np.zeros(n_seeds, bool)
        starts = np.arange(n_seeds)
        stops = np.full(n_seeds + self.seed_words + 1, n_seeds)
        stops[:n_seeds] = np.where(may_match, n_seeds, starts)
        run_ends = np.minimum.accumulate(stops[::-1])[::-1] + self.seed_words - 1
        ends = [run_ends[:n_seeds]]
        ends_after_edit = run_ends[1:]
        for _ in range(len(self.words_needed) - 1):
            ends.append(ends_after_edit[ends[-1]])
        ends = np.array(ends)
        max_ends = (ends * (ends - starts >= self.words_needed[:, None])).max(axis=0)
        return np.maximum.accumulate(max_ends) >= starts + self.seed_words

    def may_align(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a candidate mask over all excerpt pairs, as a prefilter with no false negatives.

        A word counts as an edit if it is missing from the source within the band. Short passages
        have a narrower band, so they get a separate, stricter check.
        """
        is_candidate = np.zeros((len(targets), len(sources)), bool)
        score_type = np.min_scalar_type(-_POINTS_PER_EDIT * (targets.shape[1] + 1)).type
        match_score = score_type(np.ceil((1 - self.min_identity) * _POINTS_PER_EDIT))
        cutoff = min(self.min_words * 4 // 3, self.longest)
        for min_len, max_len in ((self.min_words, cutoff), (cutoff + 1, self.longest)):
            band = self.words_needed.searchsorted(max_len, "right") - 1
            window = slice(self.longest - max_len, self.reach + max_len)
            scores = _score_positions(
                targets[:, window], sources[:, window], band, match_score
            )
            starts, ends = tee(accumulate(scores, initial=0))
            for total, min_total in zip(
                islice(ends, min_len, None), accumulate(starts, np.minimum)
            ):
                is_candidate |= total >= min_total
        return is_candidate

    def hopeful(
        self, targets: np.ndarray, sources: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Filter the columns of ``pairs`` to alignment candidates, with no false negatives.

        Each word outside the longest common subsequence requires an edit. This bound prunes most
        pairs using the words next to the seed; the rest are rechecked with twice the context.
        """
        for n_words in (_MASK_BITS, 2 * _MASK_BITS):
            if not pairs.size:
                break
            # Assume that words beyond the tested range match.
            lengths = np.append(np.arange(min(n_words, self.reach)), self.reach)
            left, right = (
                self._margins(tgt[:, :n_words], src[:, :n_words], pairs, lengths)
                for tgt, src in self._sides(targets, sources)
            )
            suffix_max = np.array(list(accumulate(right[::-1], np.maximum))[::-1])
            max_right = suffix_max[
                lengths.searchsorted(self.min_words - self.seed_words - lengths)
            ]
            pairs = pairs[
                :,
                (left + max_right).max(axis=0) + self._allowance * self.seed_words >= 0,
            ]
        return pairs

    def passages(
        self,
        targets: np.ndarray,
        sources: np.ndarray,
        pairs: np.ndarray,
        should_align: Callable[[int, int], bool],
    ) -> Iterator[tuple[int, int, Alignment]]:
        """Yield the best passage through the seed, if any, for each pair passing ``should_align``.

        Targets and sources hold one excerpt per row, and each column of ``pairs`` holds a target
        index and a source index. Positions are relative to the start of the seed.
        """
        sides = self._sides(targets, sources)
        n_options = len(self.words_needed)
        left, right = (
            self._earned(_longest_aligned_prefixes(*side, pairs, n_options - 1))
            for side in sides
        )
        has_passage = np.zeros(pairs.shape[1], bool)
        for n_edits in range(n_options):
            lengths = left[n_edits] + self.seed_words + right[: n_options - n_edits]
            has_passage |= (lengths >= self.words_needed[n_edits:, None]).any(axis=0)
        edits = np.add.outer(np.arange(n_options), np.arange(n_options))
        min_lengths = np.where(
            edits < n_options, self.words_needed.take(edits, mode="clip"), np.inf
        )
        for pair in np.flatnonzero(has_passage):
            target, source = pairs[:, pair].tolist()
            if not should_align(target, source):
                continue
            lengths = np.add.outer(left[:, pair], right[:, pair]) + self.seed_words
            scores = np.where(lengths >= min_lengths, lengths - 2 * edits, -np.inf)
            best = divmod(int(scores.argmax()), n_options)
            before, after = int(left[best[0], pair]), int(right[best[1], pair])
            source_before, source_after = (
                matched_prefix(
                    tgt[target, :n_words].tolist(), src[source].tolist(), n_edits
                )
                for (tgt, src), n_words, n_edits in zip(sides, (before, after), best)
            )
            src_span = -source_before, self.seed_words + source_after
            yield target, source, Alignment(
                -before, self.seed_words + after, *src_span, sum(best)
            )

    @property
    def _allowance(self) -> np.float32:
        """Allowed edits per word, rounded up for single-precision comparisons."""
        return np.float32(1 - self.min_identity + 1e-3)

    def _sides(self, targets: np.ndarray, sources: np.ndarray) -> list[tuple]:
        """Return the left and right contexts, each ordered outward from the seed."""
        return [
            (targets[:, side], sources[:, side])
            for side in (slice(self.reach - 1, None, -1), slice(self.longest, None))
        ]

    def _margins(
        self,
        targets: np.ndarray,
        sources: np.ndarray,
        pairs: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on one side's unused edit budget, per length and pair.

        The result is -inf where a passage cannot end at that length.
        """
        tgt = targets[pairs[0]]
        source_ids, source_idx = np.unique(pairs[1], return_inverse=True)
        src = sources[source_ids]
        n_edits = _edit_lower_bounds(tgt, src, source_idx).astype(np.float32)
        prefix_len = (tgt == src[source_idx]).argmin(axis=1).astype(np.float32)
        lengths = lengths.astype(np.float32)[:, None]
        may_end = lengths - (2 - self._allowance) * n_edits >= prefix_len
        may_end &= n_edits < len(self.words_needed)
        return np.where(
            may_end, self._allowance * lengths - n_edits, np.float32(-np.inf)
        )

    def _earned(self, lengths: np.ndarray) -> np.ndarray:
        """Invalidate extensions that score higher with fewer edits by setting a negative length."""
        scores = lengths - (1 + self.min_identity) * np.arange(len(lengths))[:, None]
        is_valid = scores + _EPSILON >= np.maximum.accumulate(scores)
        return np.where(is_valid, lengths, -self.longest)


def _score_positions(
    targets: np.ndarray, sources: np.ndarray, band: int, match_score: np.integer
) -> Iterator[np.ndarray]:
    """Yield a target-by-source score matrix for each position.

    A word scores ``match_score``, minus an edit penalty if the source lacks it within ``band``.
    """
    tgt = targets.T % _WORD_BUCKETS
    src = sources.T % _WORD_BUCKETS
    mismatch_score = match_score - _POINTS_PER_EDIT
    source_idx = np.arange(len(sources))
    scores = np.full((_WORD_BUCKETS, len(sources)), mismatch_score)
    for start in range(0, len(tgt), _ROWS_PER_STEP):
        band_words = src[max(start - band, 0) : start + _ROWS_PER_STEP + band]
        scores[band_words, source_idx] = match_score
        yield from scores.take(tgt[start : start + _ROWS_PER_STEP], axis=0)
        scores[band_words, source_idx] = mismatch_score


def _edit_lower_bounds(
    targets: np.ndarray, sources: np.ndarray, source_idx: np.ndarray
) -> np.ndarray:
    """Count each target prefix's words outside its longest common subsequence with the source.

    Uses bit-parallel LCS, with source positions stored as bitmasks (Crochemore et al., 2001).
    Words are compared by their lowest byte only, which can only lower the result.
    """
    n_words = targets.shape[1]
    n_masks = -(-n_words // _MASK_BITS)
    masks = np.zeros((n_masks, len(sources) << 8), np.uint64)
    for n, words in enumerate(
        sources.astype(np.uint8).T.copy() + (np.arange(len(sources)) << 8)
    ):
        masks[n // _MASK_BITS][words] |= np.uint64(1 << n % _MASK_BITS)
    unmatched = np.full((n_masks, len(targets)), ~np.uint64(0))
    offsets = source_idx << 8
    n_edits = np.zeros((n_words + 1, len(targets)), np.uint8)
    for n, words in enumerate(targets.astype(np.uint8).T.copy()):
        carry = None
        for bits, positions in zip(unmatched, masks):
            matched = bits & positions.take(offsets + words)
            total = bits + matched
            overflow = total < bits
            if carry is not None:
                total += carry
                overflow |= total < carry
            np.bitwise_or(total, bits ^ matched, out=bits)
            carry = overflow
        # The last sum overflows exactly when the subsequence grows.
        np.add(n_edits[n], (~carry).view(np.uint8), out=n_edits[n + 1])
    return n_edits


def _longest_aligned_prefixes(
    targets: np.ndarray, sources: np.ndarray, pairs: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return the length of the longest target prefix ending in a match, per edit count and pair.

    Computes banded Levenshtein distance, vectorized over all pairs. A pair is pruned once its
    entire row exceeds ``max_edits``.
    """
    width = 2 * max_edits + 1
    n_words = targets.shape[1]
    cost_type = np.min_scalar_type(n_words + 2 * width).type
    targets = targets.T.copy()
    sources = np.pad(sources.T.copy(), ((max_edits, max_edits), (0, 0)))
    active = np.arange(pairs.shape[1])
    lengths = np.zeros((max_edits + 2, len(active)), np.int32)
    first_row = np.concatenate(
        [np.full(max_edits, max_edits + 1), np.arange(max_edits + 1)]
    )
    row = np.repeat(first_row.astype(cost_type)[:, None], len(active), axis=1)
    for start in range(0, n_words, _ROWS_PER_STEP):
        tgt = targets[start : start + _ROWS_PER_STEP].take(pairs[0, active], axis=1)
        src = sources[start : start + _ROWS_PER_STEP + width].take(
            pairs[1, active], axis=1
        )
        for n, word in enumerate(tgt):
            mismatch = (src[n : n + width] != word).view(np.uint8)
            n_edits = (row + mismatch * cost_type(max_edits + 1)).min(axis=0)
            lengths[np.minimum(n_edits, max_edits + 1), active] = start + n + 1
            prev_row, row = row, row + mismatch
            np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
            for shift in (1 << bit for bit in range(max_edits.bit_length())):
                np.minimum(row[shift:], row[:-shift] + shift, out=row[shift:])
        remaining = np.flatnonzero(row.min(axis=0) <= max_edits)
        if not len(remaining):
            break
        active = active[remaining]
        row = row.take(remaining, axis=1)
    return lengths[:-1]
