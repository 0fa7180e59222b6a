"""An exact Jaccard self-join on word shingles, by vertical partitioning (Rong et al., 2017).

All shingles are sorted into a global order, rarest first, which is range-partitioned into
*fragments* with balanced token counts. A document's set is split into one *segment* per fragment.
The overlap of two sets is computed per fragment and then summed, so no task compares whole
documents.

Only candidate pairs that could reach the threshold are verified. They must share one of their
rarest shingles, with enough shingles remaining to reach the threshold (the prefix and position
filters). Shingles that occur once only contribute to a set's size, and identical sets are
deduplicated before the join. Shingles are 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import run_starts
from barlake.llm.components import connected_components
from barlake.llm.documents import KEY, doc_id_from_order, repeat_rows, select_documents
from barlake.llm.fingerprints import ngram_hashes, word_hashes
from barlake.llm.key_counts import CountLookup, describe_with_counts
from barlake.llm.staging import join_summary, stage

# A token is a shingle's global sort key: its frequency class, then its hash.
_CLASS_BITS = 6
_HASH_BITS = 63 - _CLASS_BITS
_PIVOT_BITS = 12
# Parity sketch size in 64-bit words. The Hamming distance between two sketches is a lower bound on
# the size of their sets' symmetric difference.
_SKETCH_WORDS = 8
_BANDS_PER_E_FOLD = 12
_SETS_PER_STRIPE = 256
_PROFILE_FIELDS = (
    "n_shingles long, digest binary, tokens array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the join: document profiles, distinct candidate sets and segments.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a
    shingle becomes one shingle. A null or wordless text has an empty set and matches nothing.
    Texts are never truncated. Null ids sort last, empty input gives empty output, and other
    columns are ignored.
    """

    threshold: Fraction
    profiles: DataFrame
    sets: DataFrame
    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        n_fragments: int = 8,
    ) -> "JaccardJoin":
        """Prepare a join that links documents whose exact similarity is at least ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        exact_threshold = Fraction(str(threshold))
        shingle_fn = partial(_hash_shingles, shingle_words)
        profile_fn = partial(_build_set_profile, shingle_words, exact_threshold)
        profiles = stage(
            describe_with_counts(docs, shingle_fn, profile_fn, _PROFILE_FIELDS),
            "profiles",
        )
        unique_sets = (
            profiles.filter(F.size("tokens") > 0)
            .groupBy("digest")
            .agg(
                F.min(F.struct(*KEY)).alias("first"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "tokens", "sketch")
                ),
            )
        )
        sets = stage(
            unique_sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )
        return cls(
            exact_threshold,
            profiles,
            sets,
            stage(_split_into_segments(sets, n_fragments), "segments"),
        )

    def components(self) -> DataFrame:
        """Assign each input row to a connected component of the similarity graph.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and KEY. ``component_id`` is
        the smallest id in the component, and one row with that id is marked ``kept``.

        To avoid all-pairs comparison within a near-duplicate cluster, each set is first compared
        with a few *hubs*, which connects most of the cluster. All candidate pairs still in
        different components are then verified, so the result is the same as for the full graph.
        """
        hub_links = stage(self._verify(self._hub_pairs()).select("a", "b"), "hub-links")
        roots = connected_components(hub_links)
        candidate_pairs = stage(
            self._pairs_apart(self._with_roots(roots)), "open-pairs"
        )
        remaining_links = stage(
            self._verify(candidate_pairs).select("a", "b"), "other-links"
        )
        if not remaining_links.isEmpty():
            roots = connected_components(remaining_links.union(roots))
        members = self._with_roots(roots).select("digest", "first", "root")
        leaders = members.groupBy("root").agg(F.min("first").alias("leader"))
        with_leaders = self.profiles.join(
            join_summary(members, leaders, ["root"]), "digest", "left"
        )
        leader = F.coalesce("leader", F.struct(*KEY))
        is_leader = (leader == F.struct(*KEY)) & (F.col("n_rows") == 0)
        return repeat_rows(with_leaders, "n_rows").select(
            doc_id_from_order(F.col("doc_order")).alias("doc_id"),
            "n_shingles",
            doc_id_from_order(leader["doc_order"]).alias("component_id"),
            (is_leader | (F.col("n_shingles") == 0)).alias("kept"),
            *KEY,
        )

    def links(self) -> DataFrame:
        """Return ``doc_id``, ``other_id``, ``overlap`` and ``jaccard`` for linked distinct sets.

        The ids are those of ``representatives``. The output is quadratic in the size of a
        near-duplicate cluster, unlike that of ``components``.
        """
        links = self._all_links()
        for side in "ab":
            doc_orders = self.sets.select("set_id", "first.doc_order").toDF(
                side, f"order_{side}"
            )
            links = links.join(doc_orders, side)
        return links.select(
            doc_id_from_order(F.least("order_a", "order_b")).alias("doc_id"),
            doc_id_from_order(F.greatest("order_a", "order_b")).alias("other_id"),
            "overlap",
            (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias("jaccard"),
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``n_links`` (the number of other matching rows) and KEY per input row.

        Identical sets are counted without generating pairs; near-duplicates cost as much as in
        ``links``.
        """
        non_empty = self.profiles.filter(F.col("n_shingles") > 0)
        copy_counts = non_empty.groupBy("digest").agg(F.sum("n_rows").alias("n_copies"))
        copy_counts = stage(copy_counts, "copies")
        digests = self.sets.select("set_id", "digest")
        both_directions = F.explode(F.create_map("a", "b", "b", "a")).alias(
            "own_id", "set_id"
        )
        edges = self._all_links().select(both_directions)
        neighbours = join_summary(
            edges, digests.join(copy_counts, "digest"), ["set_id"]
        )
        neighbour_counts = (
            neighbours.groupBy("own_id").agg(F.sum("n_copies")).toDF("set_id", "n_near")
        )
        n_links = (F.col("n_copies") - 1 + F.zeroifnull("n_near")).alias("n_links")
        totals = copy_counts.join(
            neighbour_counts.join(digests, "set_id"), "digest", "left"
        )
        totals = totals.select("digest", n_links).filter(F.col("n_links") > 0)
        with_counts = join_summary(self.profiles, totals, ["digest"], "left").fillna(
            {"n_links": 0}
        )
        doc_id = doc_id_from_order(F.col("doc_order")).alias("doc_id")
        return repeat_rows(with_counts, "n_rows").select(doc_id, "n_links", *KEY)

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to ``representative_id``, the smallest id with the same shingle set.

        Documents without words are excluded.
        """
        non_empty = self.profiles.filter(F.col("n_shingles") > 0).select(
            "doc_order", "digest"
        )
        min_orders = non_empty.groupBy("digest").agg(F.min("doc_order").alias("least"))
        return join_summary(non_empty, min_orders, ["digest"]).select(
            doc_id_from_order(F.col("doc_order")).alias("doc_id"),
            doc_id_from_order(F.col("least")).alias("representative_id"),
        )

    def _all_links(self) -> DataFrame:
        return self._verify(
            self._pairs_apart(self.sets.withColumn("root", F.col("set_id")))
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        left, right = (
            self.segments.toDF(side, "fragment", f"of_{side}") for side in "ab"
        )
        joined = pairs.join(left, "a").join(right, ["b", "fragment"])
        partial_overlap = F.size(F.array_intersect("of_a", "of_b"))
        overlaps = joined.groupBy("a", "b", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.filter(self._suffices(F.col("overlap"), F.col("sizes")))

    def _hub_pairs(self) -> DataFrame:
        """Pair each set with the hub of each of its prefix tokens and size bands.

        The hub is the set in which the token appears earliest relative to the set's size.
        """
        band = F.floor(F.log("n_shingles") * _BANDS_PER_E_FOLD)
        postings = self._postings(self.sets).withColumn(
            "band", F.explode(F.array(band, band + 1))
        )
        hub_rank = F.struct(
            F.col("rest") / F.col("n_shingles"), "set_id", "n_shingles", "rest"
        )
        hubs = postings.groupBy("token", "band").agg(F.max(hub_rank).alias("other"))
        candidates = join_summary(postings, hubs, ["token", "band"])
        return self._feasible(
            candidates.filter(F.col("set_id") != F.col("other.set_id"))
        )

    def _pairs_apart(self, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs with different ``root`` values that pass the filters.

        For each token, the sets outside its largest component are joined with all others, so pairs
        within that component are never generated. Long posting lists are salted into stripes to
        spread them across tasks.
        """
        postings = self._postings(sets, "root", "sketch")
        token_stats = (
            postings.groupBy("token", "root")
            .count()
            .groupBy("token")
            .agg(
                F.count("*").alias("n_roots"),
                F.max(F.struct("count", "root"))["root"].alias("main"),
                F.ceil(F.sum("count") / _SETS_PER_STRIPE).alias("n_stripes"),
            )
        )
        multi_root_postings = join_summary(
            postings, token_stats.filter(F.col("n_roots") > 1), ["token"]
        )
        multi_root_postings = stage(multi_root_postings, "mixed-postings")
        minority_postings = multi_root_postings.filter(
            F.col("root") != F.col("main")
        ).select(
            "token",
            F.explode(F.sequence(F.lit(0), F.col("n_stripes") - 1)).alias("stripe"),
            F.struct(
                "set_id", "root", "n_shingles", "n_shared", "rest", "sketch"
            ).alias("other"),
        )
        salted = multi_root_postings.withColumn(
            "stripe", F.pmod(F.xxhash64("set_id"), "n_stripes")
        )
        is_cross_component = (F.col("root") == F.col("main")) | (
            F.col("root") > F.col("other.root")
        )
        hamming_distance = sum(
            F.bit_count(F.col("sketch")[word].bitwiseXOR(F.col("other.sketch")[word]))
            for word in range(_SKETCH_WORDS)
        )
        max_overlap = (
            F.col("n_shared") + F.col("other.n_shared") - hamming_distance
        ) / 2
        candidates = salted.join(minority_postings, ["token", "stripe"])
        return self._feasible(
            candidates.filter(
                is_cross_component & self._suffices(max_overlap, _combined_set_size())
            )
        )

    def _postings(self, sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Return a row per prefix token of each set; ``rest`` counts the tokens from there on."""
        threshold = self.threshold
        min_overlap = F.ceil(
            F.col("n_shingles") * threshold.numerator / threshold.denominator
        )
        prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
        with_prefix = sets.withColumns(
            {"n_shared": F.size("tokens").cast("long"), "prefix": prefix}
        )
        postings = with_prefix.select(
            *("set_id", "n_shingles", "n_shared", *extra_cols),
            F.posexplode("prefix").alias("position", "token"),
        )
        return postings.withColumn("rest", F.col("n_shared") - F.col("position"))

    def _feasible(self, candidates: DataFrame) -> DataFrame:
        """Apply the position filter and deduplicate the remaining pairs.

        The overlap bound treats the joined token as the pair's first common token.
        """
        feasible = candidates.filter(
            self._suffices(F.least("rest", "other.rest"), _combined_set_size())
        )
        pairs = feasible.select("set_id", "other.set_id", _combined_set_size())
        return pairs.toDF("a", "b", "sizes").distinct()

    def _suffices(self, overlap: Column, combined_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (combined_size - overlap) * self.threshold.numerator
        )

    def _with_roots(self, roots: DataFrame) -> DataFrame:
        joined = self.sets.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return joined.withColumn("root", F.coalesce("root", "set_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, with its columns unchanged."""
    retained_docs = (
        JaccardJoin.build(docs, shingle_words, threshold).components().filter("kept")
    )
    return select_documents(docs, retained_docs.withColumn("copies", F.lit(1)))


def _combined_set_size() -> Column:
    return F.col("n_shingles") + F.col("other.n_shingles")


def _hash_shingles(n_words: int, text: bytes) -> np.ndarray:
    hashes = word_hashes(text)
    shingles = np.sort(ngram_hashes(hashes, min(n_words, len(hashes))))
    return shingles[run_starts(shingles)]


def _build_set_profile(
    n_words: int, threshold: Fraction, text: bytes, count_of: CountLookup
) -> tuple:
    """Return a shingle set's size, digest, shared tokens and parity sketch.

    The tokens and sketch are empty if too few shingles are shared to reach the threshold.
    """
    shingles = _hash_shingles(n_words, text)
    counts = count_of(shingles)
    is_shared = counts > 1
    size_and_digest = len(shingles), xxhash.xxh3_128_digest(shingles.tobytes())
    if np.count_nonzero(is_shared) < max(ceil(threshold * len(shingles)), 1):
        return *size_and_digest, [], []
    freq_classes = np.minimum(
        2 * np.log2(counts[is_shared]), 2**_CLASS_BITS - 1
    ).astype(np.int64)
    tokens = np.sort(
        freq_classes << _HASH_BITS
        | (shingles[is_shared] >> 64 - _HASH_BITS).astype(np.int64)
    )
    parities = (
        np.bincount(tokens % (64 * _SKETCH_WORDS), minlength=64 * _SKETCH_WORDS) % 2
    )
    return *size_and_digest, tokens, np.packbits(parities).view(np.int64)


def _split_into_segments(sets: DataFrame, n_fragments: int) -> DataFrame:
    """Return ``set_id``, ``fragment`` and ``segment``, using pivots that balance token counts."""
    shift = 63 - _PIVOT_BITS
    tokens = sets.select(F.explode("tokens").alias("token"))
    histogram = sorted(
        tokens.groupBy(F.shiftright("token", shift)).count().collect()
    ) or [(0, 0)]
    cum_counts = np.cumsum([count for _, count in histogram])
    pivot_indices = np.searchsorted(
        cum_counts, cum_counts[-1] * np.arange(1, n_fragments) / n_fragments
    )
    pivots = [-1, *(histogram[index][0] << shift for index in pivot_indices), 2**63 - 1]

    def filter_tokens(low: int, high: int) -> Column:
        return F.filter("tokens", lambda token: (token > low) & (token <= high))

    segments = F.array(*(filter_tokens(low, high) for low, high in pairwise(pivots)))
    exploded = sets.select(
        "set_id", F.posexplode(segments).alias("fragment", "segment")
    )
    return exploded.filter(F.size("segment") > 0)
