import numpy as np
import pytest

from barlake.llm import holder_search
from barlake.llm.fuzzy_passages import PassageFinder
from barlake.llm.holder_search import HolderSearch
from barlake.llm.run_index import RunIndex
from barlake.llm.seed_extension import PassageRule
from barlake.sources import scratch
from tests.compare import assert_same_rows
from tests.llm.made_up import corpus, replace_every_nth_word, prose

RULE = PassageRule(50, 0.8)


def make_excerpts_with_shared_line(rng, n_excerpts, line_words):
    """Generate excerpts of random word codes that share only one line, starting at the seed."""
    excerpts = rng.integers(100, 2**32, (n_excerpts, RULE.longest + RULE.reach), "<u4")
    excerpts[:, RULE.reach : RULE.reach + line_words] = np.arange(2, 2 + line_words)
    return excerpts


def inject_near_duplicate(rng, target, source, line_words):
    """Copy the words around the shared line into target, spacing edits as evenly as a passage allows."""
    edit_interval = rng.integers(3, 7)
    for side in (slice(RULE.reach - 1, None, -1), slice(RULE.reach + line_words, None)):
        words = []
        for n, word in enumerate(source[side][: rng.integers(1, rng.choice([40, 90]))]):
            edits = [[99], [99], [99], [99], [99, word], []]
            words += [word] if n % edit_interval else edits[rng.integers(len(edits))]
        target[side][: len(words)] = words


@pytest.mark.parametrize(
    ("run_words", "line_words"), [(3, 4), (3, 13), (3, 19), (2, 26)]
)
def test_run_index_has_no_false_negatives(run_words, line_words):
    rng = np.random.default_rng(line_words)
    targets, sources = (
        make_excerpts_with_shared_line(rng, 600, line_words) for _ in range(2)
    )
    for target, source in zip(targets, sources):
        inject_near_duplicate(rng, target, source, line_words)
    targets[::3, :100] = 1
    pairs = np.tile(np.arange(600), (2, 1))
    matches = [
        passage[0]
        for passage in RULE.passages(targets, sources, pairs, lambda *_: True)
    ]
    index = RunIndex(RULE, targets, run_words, padding=1)
    candidate_mask = np.zeros((600, 600), bool)
    source_indices, source_masks = index.may_align(sources)
    candidate_mask[:, source_indices] = source_masks
    assert (
        len(matches) > 50 and (candidate_mask.diagonal() | ~index.covers)[matches].all()
    )
    assert index.covers[matches].any() and candidate_mask.mean() < 0.05


@pytest.mark.parametrize("line_words", [13, 24])
def test_shared_line_does_not_trigger_all_pairs_comparison(monkeypatch, line_words):
    pair_counts = []
    original_may_align = PassageRule.may_align
    original_passages = PassageRule.passages

    def spy_may_align(rule, targets, sources):
        pair_counts.append(len(targets) * len(sources))
        return original_may_align(rule, targets, sources)

    def spy_passages(rule, targets, sources, pairs, predicate):
        pair_counts.append(pairs.shape[1])
        return original_passages(rule, targets, sources, pairs, predicate)

    monkeypatch.setattr(PassageRule, "may_align", spy_may_align)
    monkeypatch.setattr(PassageRule, "passages", spy_passages)
    excerpts = make_excerpts_with_shared_line(np.random.default_rng(0), 500, line_words)
    copied_positions = [RULE.reach + n for n in range(50) if n not in range(24, 48, 3)]
    excerpts[400, copied_positions] = excerpts[70, copied_positions]
    rows = [
        (7, 0, is_source, n, 0, 200, int(is_source), words.tobytes())
        for is_source in (False, True)
        for n, words in enumerate(excerpts)
    ]
    assert list(HolderSearch(RULE)._align(rows)) == [
        (400, 0, 200, 250, 70, 200, 250, 8)
    ]
    assert sum(pair_counts) < len(excerpts)


def test_seeds_without_matching_probe_are_filtered_before_join(spark, monkeypatch):
    join_input_counts = []
    original_places_to_compare = holder_search._places_to_compare

    def spy_places_to_compare(probes, shared_seeds):
        join_input_counts.append(shared_seeds.count())
        return original_places_to_compare(probes, shared_seeds)

    monkeypatch.setattr(holder_search, "_places_to_compare", spy_places_to_compare)
    texts = [
        f"{prose(n, 60, 'bb')} {prose(1, 5)} {prose(n, 60, 'cc')}" for n in range(40)
    ]
    assert PassageFinder().find(corpus(spark, list(enumerate(texts)))).collect() == []
    assert join_input_counts == [0]


def test_seeds_shared_only_with_later_duplicates_are_filtered_before_join(
    spark, monkeypatch
):
    join_input_counts = []
    original_places_to_compare = holder_search._places_to_compare

    def spy_places_to_compare(probes, shared_seeds):
        join_input_counts.append((probes.count(), shared_seeds.count()))
        return original_places_to_compare(probes, shared_seeds)

    monkeypatch.setattr(holder_search, "_places_to_compare", spy_places_to_compare)
    docs = corpus(spark, [(n, prose(n % 10, 120)) for n in range(30)])
    passages_df = (
        PassageFinder().find(docs).select("doc_order", "start", "end", "source_id")
    )
    assert sorted(passages_df.collect()) == [(n, 0, 120, n % 10) for n in range(10, 30)]
    assert join_input_counts == [(0, 0)]


@pytest.mark.parametrize("doc_id", [7, None])
def test_finds_near_duplicates_with_same_doc_id(spark, doc_id):
    words = prose(1, 60).split()
    # The replacement words are synthetic test data.
    copy = ["changed" if n % 6 == 2 else word for n, word in enumerate(words)]
    docs = corpus(spark, [(doc_id, " ".join(text)) for text in (words, copy)])
    deduped_rows = PassageFinder().remove_passages(docs).sort("n_removed").collect()
    assert [row.passages for row in deduped_rows] == [[], [(0, 60, doc_id, 0, 60, 10)]]


def test_results_are_independent_of_wave_and_stripe_sizes(spark, monkeypatch):
    texts = [prose(n, 90) for n in range(3)]
    texts += [
        replace_every_nth_word(text, edit_interval)
        for text in texts
        for edit_interval in (5, 6, 7)
    ]
    docs = corpus(spark, list(enumerate(texts)))
    finder = PassageFinder()
    known_passages_df = finder.find(corpus(spark, []))
    expected_df = HolderSearch(RULE).find(docs, known_passages_df)
    waves, original_search = [], HolderSearch._search

    def spy_search(self, work, wave, n_waves):
        waves.append(wave)
        return original_search(self, work, wave, n_waves)

    monkeypatch.setattr(HolderSearch, "_search", spy_search)
    monkeypatch.setattr(holder_search, "_MIN_WAVE_BYTES", 400_000)
    monkeypatch.setattr(holder_search, "_PROBES_PER_STRIPE", 1)
    monkeypatch.setattr(holder_search, "_PROBES_AT_ONCE", 1)
    assert_same_rows(HolderSearch(RULE).find(docs, known_passages_df), expected_df)
    assert len(waves) > 1 and expected_df.select("doc_order").distinct().count() == 9


def test_only_small_results_remain_in_scratch_storage(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    docs = corpus(spark, [(n, prose(n % 40, 2000)) for n in range(80)])
    assert PassageFinder().find(docs).count() == 40
    n_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < n_bytes < 80 * 2000


@pytest.mark.parametrize("line_words", [4, 13, 30, 45])
def test_subsequence_prefilter_has_no_false_negatives(line_words):
    rng = np.random.default_rng(line_words)
    targets, sources = (
        make_excerpts_with_shared_line(rng, 600, line_words) for _ in range(2)
    )
    for target, source in zip(targets, sources):
        inject_near_duplicate(rng, target, source, line_words)
    targets[::3, :100] = 1
    pairs = np.tile(np.arange(600), (2, 1))
    matches = {
        passage[0]
        for passage in RULE.passages(targets, sources, pairs, lambda *_: True)
    }
    assert len(matches) > 50 and matches <= set(
        RULE.hopeful(targets, sources, pairs)[0]
    )


@pytest.mark.parametrize("line_words", [4, 13, 30])
def test_subsequence_prefilter_prunes_pairs_sharing_only_one_line(line_words):
    rng = np.random.default_rng(line_words)
    targets, sources = (
        make_excerpts_with_shared_line(rng, 30, line_words) for _ in range(2)
    )
    assert (
        RULE.hopeful(targets, sources, np.indices((30, 30)).reshape(2, -1)).shape[1] < 9
    )


@pytest.mark.parametrize("rule", [PassageRule(12, 0.75), PassageRule(33, 0.87), RULE])
def test_prefilters_have_no_false_negatives_with_small_vocabulary(rule):
    rng = np.random.default_rng(0)
    shape = (2, 40, rule.longest + rule.reach)
    targets, sources = 1 + rng.geometric(rule.min_identity, shape).astype("<u4")
    targets[:, rule.reach : rule.longest] = sources[:, rule.reach : rule.longest] = 2
    pairs = np.indices((40, 40)).reshape(2, -1)
    matches = {
        passage[:2]
        for passage in rule.passages(targets, sources, pairs, lambda *_: True)
    }
    assert len(matches) > 50 and matches <= set(
        zip(*rule.hopeful(targets, sources, pairs))
    )
    assert matches <= set(zip(*rule.may_align(targets, sources).nonzero()))
