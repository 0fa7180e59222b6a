"""Find maximal repeats in a small set of short strings using an enhanced suffix array.

Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array. These
intervals nest like the internal nodes of a suffix tree (Abouelhoda, Kurtz and Ohlebusch, 2004). An
interval's prefix is right-maximal, and is a maximal repeat if the preceding bytes also differ.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, starmap


def prefix_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree of sorted strings bottom-up, using a single stack.

    Yields (length, first, last) for each maximal interval whose LCP has that length.
    """
    stack: list[tuple[int, int]] = []
    for index, lcp in enumerate(
        [*starmap(_common_prefix_length, pairwise(sorted_strings)), -1]
    ):
        first = index
        while stack and stack[-1][0] > lcp:
            length, first = stack.pop()
            yield length, first, index
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, first))


def anchored_repeats(
    strings: Sequence[bytes],
    anchors: Sequence[int],
    counts: Sequence[int],
    min_length: int,
) -> Iterator[tuple[int, int, list[int]]]:
    """Find the maximal repeats of at least ``min_length`` bytes.

    Yields (bytes before the anchor, length, indices of all strings containing the repeat).

    ``strings[i]`` represents ``counts[i]`` copies. Repeats must be aligned on ``anchors``, so the
    suffix array can be sparse: it holds only suffixes that start where the anchors' left contexts
    diverge. The start of a string is treated as distinct from any byte.
    """
    if len(strings) == 1:
        if counts[0] > 1 and len(strings[0]) >= min_length:
            yield anchors[0], len(strings[0]), [0]
        return
    starts = [(index, 0) for index, count in enumerate(counts) if count > 1] * 2
    left_contexts = sorted(
        (strings[i][:anchor][::-1], i) for i, anchor in enumerate(anchors)
    )
    for length, first, last in prefix_intervals(
        [context for context, _ in left_contexts]
    ):
        starts += [
            (index, anchors[index] - length)
            for _, index in left_contexts[first : last + 1]
        ]
    suffixes = sorted(
        (strings[index][start:], (index, start))
        for index, start in starts
        if len(strings[index]) - start >= min_length
    )
    positions = [position for _, position in suffixes]
    prev_bytes = [
        strings[index][start - 1] if start else None for index, start in positions
    ]
    changes = list(
        accumulate((a is None or a != b for a, b in pairwise(prev_bytes)), initial=0)
    )
    for length, first, last in prefix_intervals([suffix for suffix, _ in suffixes]):
        left_diverse = changes[last] > changes[first]
        if left_diverse and length >= min_length:
            index, start = positions[first]
            yield anchors[index] - start, length, list(
                dict(positions[first : last + 1])
            )


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8
