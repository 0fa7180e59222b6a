from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlake.llm.chaining import (
    GAP_COST,
    Anchor,
    align_chain,
    collinear_chains,
    edit_distance,
)
from barlake.llm.fuzzy_passages import PassageFinder
from barlake.llm.seed_extension import PassageRule
from tests.llm.made_up import (
    corpus,
    replace_every_nth_word,
    sort_rows_nulls_last,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
    words_of,
)

PASSAGE = prose(1, 200)
WORDS = PASSAGE.split()


def surround_with_filler(seed, passage):
    return f"{prose(seed, 30, 'bb')}\n{passage}\n{prose(seed, 20, 'cc')}"


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    texts = {
        1: f"{prose(2, 40)} {PASSAGE} {prose(3, 40)}",
        2: surround_with_filler(2, PASSAGE.upper()),
        3: surround_with_filler(3, replace_every_nth_word(PASSAGE, 13)),
        4: surround_with_filler(
            4, " ".join([*WORDS[:60], "three new words", *WORDS[60:120], *WORDS[125:]])
        ),
        5: surround_with_filler(5, " ".join(WORDS[100:150])),
        6: surround_with_filler(6, " ".join(WORDS[100:149])),
        7: surround_with_filler(7, " ".join(WORDS[120:] + WORDS[:70])),
        8: surround_with_filler(8, f"{PASSAGE} {prose(80, 100, 'bb')} {PASSAGE}"),
        9: surround_with_filler(9, replace_every_nth_word(PASSAGE, 3)),
        10: prose(10, 500),
    }
    deduped_df = PassageFinder().remove_passages(corpus(spark, list(texts.items())))
    rows_by_id = {row.doc_id: row for row in deduped_df.collect()}
    assert {
        n: (row.n_removed, row.n_spans) for n, row in rows_by_id.items() if row.passages
    } == {
        2: (200, 1),
        3: (200, 1),
        4: (198, 1),
        5: (50, 1),
        7: (150, 1),
        8: (400, 2),
    }
    assert rows_by_id[2].passages == [(30, 230, 1, 40, 240, 0)]
    assert rows_by_id[2].text == f"{prose(2, 30, 'bb')}\n{prose(2, 20, 'cc')}"
    assert all(
        row.text == texts[n] for n, row in rows_by_id.items() if not row.passages
    )
    for n, row in rows_by_id.items():
        for start, end, source_id, source_start, source_end, n_edits in row.passages:
            original = texts[source_id].lower().split()[source_start:source_end]
            assert levenshtein(texts[n].lower().split()[start:end], original) == n_edits
            assert n_edits <= 0.2 * (end - start)


def test_repeated_passage_is_attributed_only_to_first_document(spark):
    docs = corpus(spark, [(n, f"intro{n} {PASSAGE} end{n}") for n in range(300)])
    deduped_rows = PassageFinder().remove_passages(docs).filter("doc_id > 0").collect()
    assert [row.passages for row in deduped_rows] == [[(1, 201, 0, 1, 201, 0)]] * 299


def test_removes_exact_repeats_whose_parts_first_appear_in_separate_documents(spark):
    rng = Random(0)
    lines = [prose(n, rng.randint(9, 30)) for n in range(6)] + ["la " * 17]
    texts = [surround_with_filler(n, line) for n, line in enumerate(lines)]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(2, 6))) for _ in range(150)]
    deduped_df = (
        PassageFinder()
        .remove_passages(corpus(spark, list(enumerate(texts))))
        .sort("doc_id")
    )
    seen, n_docs_with_repeats = set(), 0
    for row, words in zip(deduped_df.collect(), map(str.split, texts), strict=True):
        runs = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        repeated_positions = {
            start + n
            for start, run in enumerate(runs)
            if run in seen
            for n in range(50)
        }
        assert repeated_positions <= {
            n for passage in row.passages for n in range(passage.start, passage.end)
        }
        for start, end, source_id, source_start, source_end, n_edits in row.passages:
            original = texts[source_id].split()[source_start:source_end]
            assert (
                source_id < row.doc_id
                and levenshtein(words[start:end], original) <= n_edits
            )
        seen.update(runs)
        n_docs_with_repeats += bool(repeated_positions)
    assert n_docs_with_repeats > 30


def test_near_duplicate_matches_source_when_earlier_documents_share_its_seeds(spark):
    # The replacement word is synthetic test data.
    texts = [
        WORDS[:45],
        WORDS[15:60],
        WORDS[:60],
        [*WORDS[:29], "changed", *WORDS[30:60]],
    ]
    docs = corpus(spark, list(enumerate(map(" ".join, texts), 1)))
    deduped_rows = PassageFinder().remove_passages(docs).sort("doc_id").collect()
    assert [row.passages for row in deduped_rows] == [
        [],
        [],
        [],
        [(0, 60, 3, 0, 60, 1)],
    ]


def test_removes_near_duplicates_whose_parts_first_appear_in_separate_documents(spark):
    rng = Random(0)
    lines = [prose(n, rng.randint(20, 30)) for n in range(8)]
    originals = [" ".join(rng.sample(lines, 3)).split() for _ in range(40)]
    # The replacement words are synthetic test data.
    copies = [
        [*words[:29], f"changed{n}", *words[30:]] for n, words in enumerate(originals)
    ]
    texts = [surround_with_filler(n, line) for n, line in enumerate(lines)]
    texts += map(" ".join, originals + copies)
    deduped_df = (
        PassageFinder()
        .remove_passages(corpus(spark, list(enumerate(texts))))
        .sort("doc_id")
    )
    assert [row.n_removed for row in deduped_df.tail(len(copies))] == list(
        map(len, copies)
    )


def apply_random_edits(rng, words, n_edits):
    """Randomly substitute, insert or delete words, leaving both ends intact. New words are synthetic."""
    words = list(words)
    for position in sorted(rng.sample(range(4, len(words) - 4), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [["changed"], ["added", words[position]], []]
        )
    return words


def test_removes_injected_passages_within_edit_distance_threshold(spark):
    rng = Random(0)
    originals = [prose(1000 + n, rng.randint(50, 100)).split() for n in range(160)]
    edit_rates = [0.05, 0.1, 0.15, 0.2] * 40
    copies = [
        apply_random_edits(rng, w, int(rate * len(w)))
        for w, rate in zip(originals, edit_rates)
    ]
    for edit_interval in range(5, 11):
        originals.append(prose(edit_interval, 50).split())
        copies.append(
            [
                "changed" if n % edit_interval == 2 else w
                for n, w in enumerate(originals[-1])
            ]
        )
    docs = corpus(spark, list(enumerate(map(" ".join, originals + copies))))
    deduped_rows = (
        PassageFinder().remove_passages(docs).sort("doc_id").tail(len(copies))
    )
    remaining_word_counts = []
    for row, original, copy in zip(deduped_rows, originals, copies, strict=True):
        if len(copy) >= max(50, 5 * levenshtein(copy, original)):
            remaining_word_counts.append(len(copy) - row.n_removed)
        for start, end, source_id, source_start, source_end, n_edits in row.passages:
            distance = levenshtein(
                copy[start:end], originals[source_id][source_start:source_end]
            )
            assert distance <= n_edits and end - start >= max(50, 5 * n_edits)
    assert remaining_word_counts.count(0) == len(remaining_word_counts) > 120


def test_alignment_prefilter_has_no_false_negatives():
    rule = PassageRule(50, 0.8)
    rng = np.random.default_rng(0)

    def mutate_context(words):
        remaining = np.delete(
            words, rng.choice(len(words), rng.integers(60), replace=False)
        )
        replace_mask = rng.random(len(remaining)) < 0.25 * rng.random()
        return np.where(
            replace_mask, rng.integers(2, 2**32, len(remaining)), remaining
        )[: rule.reach]

    left, right = rng.integers(2, 2**32, (2, 300))
    excerpts = np.array(
        [
            [*mutate_context(left)[::-1], 2, 3, 4, 5, *mutate_context(right)]
            for _ in range(60)
        ],
        "<u4",
    )
    targets, sources = excerpts[:30], excerpts[30:]
    pairs = np.indices((30, 30)).reshape(2, -1)
    matches = [
        passage[:2]
        for passage in rule.passages(targets, sources, pairs, lambda *_: True)
    ]
    candidate_mask = rule.may_align(targets, sources)
    assert (
        len(matches) > 30
        and all(candidate_mask[pair] for pair in matches)
        and not candidate_mask.all()
    )


def test_returns_one_result_per_edge_case_row(spark):
    rows = [
        *make_edge_case_texts(),
        (950, "12 " * 30_000),
        (951, replace_every_nth_word(prose(904, 60_000), 499)),
    ]
    deduped_rows = (
        PassageFinder()
        .remove_passages(with_conflicting_columns(corpus(spark, rows)))
        .collect()
    )
    copies = [(None, prose(907, 80)), *rows[-2:]]
    assert sort_rows_nulls_last(
        (row.doc_id, row.n_words, row.text) for row in deduped_rows
    ) == sort_rows_nulls_last(
        (n, len(words_of(text)), "" if (n, text) in copies else text or "")
        for n, text in rows
    )
    assert PassageFinder().remove_passages(corpus(spark, [])).collect() == []


_SHORT_SEQUENCES = st.lists(st.integers(0, 2), max_size=9)
_ANCHORS = st.builds(Anchor, st.integers(0, 80), st.integers(0, 80), st.integers(3, 12))


@given(_SHORT_SEQUENCES, _SHORT_SEQUENCES, st.integers(0, 9))
def test_edit_distance_matches_levenshtein_up_to_limit(a, b, limit):
    assert edit_distance(a, b, limit) == min(levenshtein(a, b), limit + 1)


@given(st.sets(_ANCHORS, min_size=1, max_size=25).map(sorted))
def test_fenwick_tree_chaining_matches_quadratic_recurrence(anchors):
    scores = {}
    for anchor in anchors:
        gaps = {
            (
                anchor.start - a.start - a.length,
                anchor.source_start - a.source_start - a.length,
                s,
            )
            for a, s in scores.items()
        }
        predecessor_scores = [
            score - GAP_COST * (x + y) for x, y, score in gaps if min(x, y) > -3
        ]
        scores[anchor] = anchor.length + max([0, *predecessor_scores])
    chains = collinear_chains(anchors, seed_words=3)
    assert chains[0][0] == pytest.approx(max(scores.values()))
    assert all(score == pytest.approx(scores[chain[-1]]) for score, chain in chains)
    assert sorted(anchor for _, chain in chains for anchor in chain) == anchors


def test_non_matching_gap_splits_chain():
    source = list(range(200))
    target = [*source[:80], *range(1000, 1040), *source[120:]]
    alignments = align_chain(
        target, source, [Anchor(30, 30, 8), Anchor(150, 150, 8)], 0.8
    )
    assert list(alignments) == [(0, 80, 0, 80, 0), (120, 200, 120, 200, 0)]
