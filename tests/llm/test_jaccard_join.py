from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    corpus,
    replace_every_nth_word,
    sort_rows_nulls_last,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)
from tests.made_up import make_df


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return [
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for i, j, *_ in edges:
        old_root, new_root = max(roots[i], roots[j]), min(roots[i], roots[j])
        roots = [new_root if root == old_root else root for root in roots]
    return roots


def make_mutated_texts(seed):
    """Generate texts of widely varying similarity by replacing or dropping words in earlier ones."""
    rng = Random(seed)
    texts = [prose(n, rng.randint(30, 90)).split() for n in range(6)]
    for n in range(150):
        words = rng.choice(texts)[rng.randrange(3) :]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"new{n}"
        texts.append(words)
    rng.shuffle(texts)
    return list(dict.fromkeys(map(" ".join, texts)))


@pytest.mark.parametrize(("n", "percent", "n_fragments"), [(4, 85, 8), (1, 93, 1)])
def test_links_and_components_match_brute_force(spark, n, percent, n_fragments):
    text_by_shingles = {
        frozenset(shingles(text, n)): text for text in make_mutated_texts(n)
    }
    docs = corpus(spark, list(enumerate(text_by_shingles.values())))
    join = JaccardJoin.build(docs, n, percent / 100, n_fragments)
    links = brute_force_similar_pairs(text_by_shingles, percent)
    assert collect_sorted_rows(join.links().drop("jaccard")) == links
    roots = find_component_roots(len(text_by_shingles), links)
    assert 10 < len(set(roots)) < len(roots) - 10
    assert collect_sorted_rows(
        join.components().select("doc_id", "component_id")
    ) == list(enumerate(roots))
    fragment_sizes = (
        join.segments.groupBy("fragment").agg(F.sum(F.size("segment"))).collect()
    )
    assert len(fragment_sizes) == n_fragments
    assert max(row[1] for row in fragment_sizes) < 1.5 * min(
        row[1] for row in fragment_sizes
    )


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(23)]
    texts = [
        words,
        words[:20],
        words[4:],
        ["A", "b"],
        ["a\t", "B"],
        ["É"],
        ["é"],
        ["b", "a"],
    ]
    rows = sort_rows_nulls_last(
        [*enumerate(map(" ".join, texts)), *make_edge_case_texts()]
    )
    shingle_sets = [shingles(text, 4) for _, text in rows]
    roots = find_component_roots(len(rows), brute_force_similar_pairs(shingle_sets, 85))
    expected = [
        (rows[i][0], len(shingle_sets[i]), rows[r][0], i == r)
        for i, r in enumerate(roots)
    ]
    assert {
        (1, 17, 0, False),
        (2, 16, 2, True),
        (4, 1, 3, False),
        (6, 1, 6, True),
    } < set(expected)
    join = JaccardJoin.build(with_conflicting_columns(corpus(spark, rows)), 4, 0.85)
    assert sort_rows_nulls_last(
        row[:4] for row in join.components().collect()
    ) == sort_rows_nulls_last(expected)
    duplicates_df = join.representatives().filter("NOT doc_id <=> representative_id")
    assert collect_sorted_rows(duplicates_df) == [(None, 907), (4, 3)]


def test_link_counts_include_duplicate_texts_and_rows(spark):
    texts = make_mutated_texts(3)[:60]
    rows = [
        *enumerate(texts + texts[:20] + texts[:5]),
        (0, texts[0]),
        *make_edge_case_texts(),
    ]
    rows += [(950, "the same row twice")] * 2
    links = brute_force_similar_pairs([shingles(text, 5) for _, text in rows], 80)
    expected = Counter(node for *endpoints, _ in links for node in endpoints)
    link_counts_df = JaccardJoin.build(
        with_conflicting_columns(corpus(spark, rows))
    ).link_counts()
    assert sort_rows_nulls_last(
        link_counts_df.select("doc_id", "n_links").collect()
    ) == sort_rows_nulls_last(
        (doc_id, expected[n]) for n, (doc_id, _) in enumerate(rows)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = prose(1, 400)
    original_verify = JaccardJoin._verify
    pair_counts = []

    def spy_verify(self, pairs):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    rows = [
        (n, replace_every_nth_word(base_text, 201 + n % 199, f"copy{n}-"))
        for n in range(600)
    ]
    rows.append((700, prose(2, 9)))
    docs = with_conflicting_columns(corpus(spark, rows))
    assert_same_rows(drop_near_duplicates(docs), docs.filter("doc_id IN (0, 700)"))
    assert sum(pair_counts) < 10 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (70, 99),
    ]
    components_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(components_df) == [
        (n, root)
        for n, root in enumerate(find_component_roots(100, edges))
        if n != root
    ]
