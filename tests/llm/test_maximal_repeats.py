import re
from collections import defaultdict
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlake.llm.maximal_repeats import Repeats
from barlake.llm.suffix_intervals import prefix_intervals
from tests.llm.made_up import (
    corpus,
    replace_every_nth_word,
    sort_rows_nulls_last,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, window):
    seen, results = set(), {}
    for doc_id, text in sort_rows_nulls_last(set(rows)):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduped_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results[doc_id, text] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", repeat_mask)],
            deduped_bytes,
        )
    return sort_rows_nulls_last((row[0], *results[row]) for row in rows)


def collect_repeat_groups(repeats):
    groups = defaultdict(list)
    for row in repeats.occurrences().collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert all(len(set(occurrences)) == n for (_, _, n), occurrences in groups.items())
    return sorted(
        (length, sorted(occurrences)) for (_, length, _), occurrences in groups.items()
    )


def test_removes_exactly_the_repeated_bytes_from_prose_and_edge_case_rows(spark):
    passage = prose(1, 300)
    cyrillic = prose(2, 60, "cc")
    rows = [
        (5, passage),
        (3, replace_every_nth_word(passage, 40)),
        (7, f"{prose(3, 50)} {passage[200:700]}"),
    ]
    rows += [(8, f"ж{cyrillic}д"), (9, f"ö{cyrillic}е"), (10, f"{prose(4, 40)} " * 3)]
    rows += [
        (11, passage[:99]),
        (12, passage[99:199]),
        (13, passage[:50]),
        (14, passage[50:100]),
    ]
    docs = with_conflicting_columns(corpus(spark, rows + make_edge_case_texts()))
    deduped_rows = Repeats.find(docs).remove_from(docs).collect()
    assert sort_rows_nulls_last(deduped_rows) == brute_force_remove_repeats(
        rows + make_edge_case_texts(), 100
    )


@pytest.mark.parametrize(("window", "max_fragments"), [(13, 4096), (13, 40), (16, 1)])
def test_binary_alphabet_matches_brute_force_regardless_of_anchor_partitioning(
    spark, window, max_fragments
):
    rng = Random(window)
    texts = [
        "".join(rng.choices("ab", [2, 1], k=rng.randrange(200))) for _ in range(25)
    ]
    docs = corpus(spark, list(enumerate(texts)))
    repeats = Repeats.find(docs, window, max_fragments)
    deduped_rows = repeats.remove_from(docs).collect()
    assert sort_rows_nulls_last(deduped_rows) == brute_force_remove_repeats(
        list(enumerate(texts)), window
    )
    for length, occurrences in collect_repeat_groups(repeats):
        (substring,) = {
            texts[doc_id][start : start + length] for doc_id, start in occurrences
        }
        expected_occurrences = [
            (doc_id, match.start())
            for doc_id, text in enumerate(texts)
            for match in re.finditer(f"(?={substring})", text)
        ]
        assert occurrences == expected_occurrences


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    passage = prose(1, 400)
    texts = [f"A{passage}1", f"BB{passage}2{passage}", passage, prose(2, 400)]
    expected = [(0, 1), (1, 2), (1, 3 + len(passage)), (2, 0)]
    assert collect_repeat_groups(
        Repeats.find(corpus(spark, list(enumerate(texts))))
    ) == [(len(passage), expected)]


def test_empty_input_returns_no_rows(spark):
    docs = corpus(spark, [])
    assert Repeats.find(docs).remove_from(docs).collect() == []


@given(st.lists(st.text("ab\x00", max_size=5).map(str.encode), max_size=10).map(sorted))
def test_prefix_intervals_match_brute_force(strings):
    expected = set()
    for first in range(len(strings)):
        for last in range(first + 1, len(strings)):
            prefix = commonprefix(strings[first : last + 1])
            matching_indices = [
                n for n, string in enumerate(strings) if string.startswith(prefix)
            ]
            expected.add((len(prefix), matching_indices[0], matching_indices[-1]))
    assert sorted(prefix_intervals(strings)) == sorted(expected)
