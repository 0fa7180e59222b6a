"""Seed chaining and word-level alignment of two word sequences."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

# Gap penalty per word skipped in either text. Each matched word adds 1 to the chain score.
GAP_COST = 0.125
# Maximum number of words an alignment can extend beyond its outermost seeds.
MAX_EXTENSION_WORDS = 64
_MAX_GAP_EDITS = 16
_MAX_EDITS_WITHOUT_GAIN = 4


class Anchor(NamedTuple):
    """A run of words that matches exactly between the target and the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Aligned target and source word ranges (end-exclusive) and their edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


def merge_seeds(matches: Iterable[tuple[int, int]], seed_words: int) -> list[Anchor]:
    """Merge overlapping or adjacent seeds on the same diagonal into anchors sorted by start.

    Each match is a (target start, source start) pair.
    """
    anchors: list[Anchor] = []
    prev_diagonal, anchor_start, end = None, 0, 0
    for diagonal, start in sorted(
        (source_start - start, start) for start, source_start in matches
    ):
        if diagonal == prev_diagonal and start <= end:
            anchors.pop()
        else:
            anchor_start = start
        prev_diagonal, end = diagonal, start + seed_words
        anchors.append(
            Anchor(anchor_start, anchor_start + diagonal, end - anchor_start)
        )
    return sorted(anchors)


def collinear_chains(
    anchors: Sequence[Anchor], seed_words: int
) -> list[tuple[float, list[Anchor]]]:
    """Partition anchors, sorted by start, into collinear chains in descending score order.

    Consecutive anchors may overlap by less than the seed length. The gap cost is linear, so an
    anchor's best predecessor is a prefix maximum over source positions, which a Fenwick tree finds
    in O(log n) during a sweep of the target. Each chain is returned with the best score of any
    chain ending at the same anchor.
    """
    ends = [
        (start + n - seed_words, source + n - seed_words)
        for start, source, n in anchors
    ]
    source_ends = sorted(source_end for _, source_end in ends)
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    prefix_maxima = _PrefixMaxima(len(anchors))
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while ends[pending[-1]][0] < start:
            candidate = pending.pop()
            value = scores[candidate] + GAP_COST * (
                sum(ends[candidate]) + 2 * seed_words
            )
            prefix_maxima.offer(
                bisect_left(source_ends, ends[candidate][1]), (value, candidate)
            )
        value, predecessor = prefix_maxima.before(
            bisect_left(source_ends, source_start)
        )
        prefix_score = value - GAP_COST * (start + source_start)
        scores.append(length + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else None)

    chains, visited = [], {None}
    for last in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain, index = [], last
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append((scores[last], chain[::-1]))
    return chains


def align_chain(
    target: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_identity: float,
) -> Iterator[Alignment]:
    """Align the gaps of a chain and extend its ends.

    The chain is split at any gap that needs too many edits, so each alignment has at most
    ``1 - min_identity`` edits per target word.
    """
    max_edit_rate = 1 - min_identity
    current = None
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        if current:
            overlap = max(current.end - start, current.source_end - source_start, 0)
            gaps = (
                target[current.end : start + overlap],
                source[current.source_end : source_start + overlap],
            )
            n_edits = current.n_edits + edit_distance(*gaps, _MAX_GAP_EDITS)
            if n_edits <= min(
                current.n_edits + _MAX_GAP_EDITS, max_edit_rate * (end - current.start)
            ):
                current = Alignment(
                    current.start, end, current.source_start, source_end, n_edits
                )
                continue
            yield _extend(target, source, current, max_edit_rate)
        current = Alignment(start, end, source_start, source_end, 0)
    yield _extend(target, source, current, max_edit_rate)


def edit_distance(a: Sequence[int], b: Sequence[int], max_edits: int) -> int:
    """Return the Levenshtein distance, or ``max_edits + 1`` if it exceeds ``max_edits``."""
    if abs(len(a) - len(b)) <= max_edits:
        for n_edits, wavefront in enumerate(islice(_wavefronts(a, b), max_edits + 1)):
            if wavefront.get(len(b) - len(a)) == len(a):
                return n_edits
    return max_edits + 1


def matched_prefix(a: Sequence[int], b: Sequence[int], n_edits: int) -> int:
    """Return the length of a prefix of ``b`` that matches ``a`` within ``n_edits`` edits.

    The prefix ends with the same word as ``a``. The caller must ensure that one exists.
    """
    if not a:
        return 0
    wavefront = next(islice(_wavefronts(a, b), n_edits, None))
    lengths = (
        len(a) + diagonal for diagonal, offset in wavefront.items() if offset == len(a)
    )
    return max(n for n in lengths if n and b[n - 1] == a[-1])


class _PrefixMaxima:
    """A Fenwick tree for prefix-maximum queries over (value, anchor index) pairs."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self.nodes = [self.NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self.nodes):
            self.nodes[node] = max(self.nodes[node], entry)
            node += node & -node

    def before(self, index: int) -> tuple[float, int]:
        best, node = self.NOTHING, index
        while node:
            best = max(best, self.nodes[node])
            node -= node & -node
        return best


def _wavefronts(a: Sequence[int], b: Sequence[int]) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest offset in ``a`` after 0, 1, 2, ... edits (Ukkonen, 1985)."""
    start_offsets = {0: 0}
    while True:
        wavefront = {}
        for diagonal, i in start_offsets.items():
            limit = min(len(a), len(b) - diagonal)
            while i < limit and a[i] == b[i + diagonal]:
                i += 1
            if -len(a) <= diagonal <= len(b):
                wavefront[diagonal] = min(i, limit)
        yield wavefront
        start_offsets = {
            d: max(
                wavefront.get(d - 1, -1),
                wavefront.get(d, -2) + 1,
                wavefront.get(d + 1, -2) + 1,
            )
            for d in range(min(wavefront) - 1, max(wavefront) + 2)
        }


def _extend(
    target: Sequence[int],
    source: Sequence[int],
    alignment: Alignment,
    max_edit_rate: float,
) -> Alignment:
    start, end, source_start, source_end, n_edits = alignment
    before = (
        target[max(start - MAX_EXTENSION_WORDS, 0) : start],
        source[max(source_start - MAX_EXTENSION_WORDS, 0) : source_start],
    )
    after = (
        target[end : end + MAX_EXTENSION_WORDS],
        source[source_end : source_end + MAX_EXTENSION_WORDS],
    )
    left = _best_prefixes(before[0][::-1], before[1][::-1], max_edit_rate)
    right = _best_prefixes(*after, max_edit_rate)
    return Alignment(
        start - left[0],
        end + right[0],
        source_start - left[1],
        source_end + right[1],
        n_edits + left[2] + right[2],
    )


def _best_prefixes(
    a: Sequence[int], b: Sequence[int], max_edit_rate: float
) -> tuple[int, int, int]:
    """Return the lengths and edit count of the prefix pair with the most unused edit budget."""
    best, best_margin = (0, 0, 0), -1.0
    for n_edits, wavefront in enumerate(_wavefronts(a, b)):
        diagonal = max(wavefront, key=wavefront.get)
        margin = max_edit_rate * wavefront[diagonal] - n_edits
        if margin > best_margin:
            best = (wavefront[diagonal], wavefront[diagonal] + diagonal, n_edits)
            best_margin = margin
        if (
            wavefront[diagonal] == len(a)
            or n_edits - best[2] >= _MAX_EDITS_WITHOUT_GAIN
        ):
            break
    return best
