"""Quality filters based on text statistics and similarity to trusted documents.

Similarity is the log-likelihood ratio of a text's hashed unigrams, bigrams and word suffixes under
two multinomials, fitted to the trusted documents and the full corpus (after Xie et al., 2023). Only
built-in expressions are used. The single corpus shuffle writes one row per bucket per task.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.documents import (
    WORD,
    sample_by_id,
    make_temp_column_names,
    text_or_empty,
    words,
)
from barlake.llm.expressions import let

SYMBOL = "[#*$%&|<>]"
# Weights are fixed-point (thousandths), so sums and filter decisions are exact on every machine.
_WEIGHT_UNITS = 1000
_POSITION_BITS = 32


@dataclass(frozen=True)
class LikelihoodRatio:
    """Stores log(trusted / corpus probability) per n-gram hash bucket, in thousandths."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        max_trusted: int = 50_000,
        n_buckets: int = 1 << 15,
        smoothing: float = 10.0,
    ) -> "LikelihoodRatio":
        """Fit weights by counting n-grams in ``docs`` and its ``trusted`` subset in one pass.

        At most ``max_trusted`` trusted ``doc_id`` values are sampled, by hash. ``smoothing`` is
        added to each bucket's observed trusted count and to its expected count under the corpus
        distribution. All weights are 0 if there is no trusted text.
        """
        sample = sample_by_id(trusted.select("doc_id").dropna().distinct(), max_trusted)
        flags = F.broadcast(sample.withColumn("trusted", F.lit(True)))
        flagged = docs.select("doc_id", "text").join(flags, "doc_id", "left")
        tokenized = flagged.select("trusted", words(text_or_empty()).alias("words"))
        bigrams = tokenized.select(
            "trusted", F.explode_outer(_word_bigrams(F.col("words"))).alias("pair")
        )
        word = F.col("pair.word")
        next_word = F.col("pair.following")
        hashes = (
            F.hash(word),
            _chained(F.hash(word), F.hash(next_word)),
            _suffix_hash(word),
        )
        buckets = F.explode(
            F.array(*(F.pmod(hash_col, F.lit(n_buckets)) for hash_col in hashes))
        )
        ngrams = bigrams.filter(F.col("pair").isNotNull()).select(
            "trusted", buckets.alias("bucket")
        )
        counts = (
            ngrams.groupBy("bucket").agg(F.count("*"), F.count("trusted")).collect()
        )
        trusted_fraction = sum(row[2] for row in counts) / max(
            sum(row[1] for row in counts), 1
        )
        weights = [0] * n_buckets
        for bucket, n_corpus, n_trusted in counts:
            ratio = (n_trusted + smoothing) / (n_corpus * trusted_fraction + smoothing)
            weights[bucket] = round(_WEIGHT_UNITS * log(ratio))
        return cls(tuple(weights))

    def per_ngram(self, ngram_hashes: Column) -> Column:
        """Return the mean weight of an array of hashed n-grams, or 0 if it is empty."""
        # Spark constant-folds this string into an array; a literal per bucket would bloat the plan.
        lookup = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<long>"
        )

        def add_weight(acc: Column, ngram: Column) -> Column:
            return acc + lookup[F.pmod(ngram, F.lit(len(self.weights)))]

        total = F.aggregate(ngram_hashes, F.lit(0).cast("long"), add_weight)
        return total / _WEIGHT_UNITS / F.greatest(F.size(ngram_hashes), F.lit(1))


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_log_ratio: float = -0.4,
) -> DataFrame:
    """Add text statistics, the mean ``log_ratio`` per n-gram and the ``kept`` flag.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (matches of ``SYMBOL``)
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words in trigrams that occur more than once
    - ``base_failed``: under ``min_words`` words, or over ``max_repeated_percent`` of them repeated
    - ``kept``: the base rules pass and the ratio is at least ``min_log_ratio``

    Rows are evaluated independently and without truncation, so duplicate rows and null ids need no
    special handling. Null or empty text gets zero statistics and fails. Existing output columns
    are overwritten.
    """
    text = text_or_empty()
    temp_cols = make_temp_column_names(
        docs, "words", "lines", "hashes", "pairs", "ngrams", "windows"
    )
    text_words, lines, hashes, bigram_hashes, ngram_hashes, windows = map(
        F.col, temp_cols
    )
    temp_exprs = [
        words(text),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        F.transform(text_words, lambda word: F.hash(word)),
        _extend_ngram_hashes(hashes, hashes),
        F.concat(hashes, bigram_hashes, F.transform(text_words, _suffix_hash)),
        _sorted_trigrams(
            text_words,
            _find_duplicate_positions(_extend_ngram_hashes(hashes, bigram_hashes)),
        ),
    ]
    for name, expr in zip(temp_cols, temp_exprs, strict=True):
        docs = docs.withColumn(name, expr)
    counts = {
        "n_words": F.size(text_words),
        "word_chars": F.length(F.array_join(text_words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(windows),
    }
    with_stats = (
        docs.withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("log_ratio", model.per_ngram(ngram_hashes))
        .drop(*temp_cols)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    flagged = with_stats.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
    )


def _word_bigrams(text_words: Column) -> Column:
    """Pair each word with the next; the last word is paired with null."""
    next_words = F.slice(text_words, 2, F.size(text_words))
    return F.arrays_zip(text_words.alias("word"), next_words.alias("following"))


def _suffix_hash(word: Column) -> Column:
    """Hash the last two characters, inverting the bits to avoid colliding with that unigram."""
    return F.bitwise_not(F.hash(F.substring(word, -2, 2)))


def _chained(word_hash: Column, rest_hash: Column) -> Column:
    """Combine a word's hash with the next n-gram's hash, so each word is hashed only once."""
    return word_hash.bitwiseXOR(F.shiftrightunsigned(rest_hash, 3))


def _extend_ngram_hashes(word_hashes: Column, ngram_hashes: Column) -> Column:
    """Build (n+1)-gram hashes from each word and the next n-gram, padding the end with null."""
    padded = F.concat(ngram_hashes, F.array(F.hash(F.lit(None))))
    return F.zip_with(word_hashes, F.slice(padded, 2, F.size(word_hashes)), _chained)


def _find_duplicate_positions(hashes: Column) -> Column:
    """Find the positions of duplicate hashes by sorting (hash, position) pairs packed as longs."""

    def pack_key(value: Column, position: Column) -> Column:
        # Non-nullable elements let Spark sort the array without boxing.
        return F.coalesce(
            F.shiftleft(value.cast("long"), _POSITION_BITS) + position, F.lit(0)
        )

    def find_adjacent_duplicates(keys: Column) -> Column:
        def pair_if_same_hash(key: Column, next_key: Column) -> Column:
            same_hash = F.shiftright(key.bitwiseXOR(next_key), _POSITION_BITS) == 0
            return F.when(same_hash, F.array(key, next_key))

        pairs = F.zip_with(keys, F.slice(keys, 2, F.size(keys)), pair_if_same_hash)
        return F.flatten(F.array_compact(pairs))

    dup_keys = let(
        F.sort_array(F.transform(hashes, pack_key)), find_adjacent_duplicates
    )
    positions = F.transform(
        dup_keys, lambda key: key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    )
    return F.array_distinct(positions)


def _sorted_trigrams(text_words: Column, positions: Column) -> Column:
    """Return the word trigrams at ``positions``, sorted so that duplicates are adjacent."""

    def get_trigram(position: Column) -> Column:
        fields = (
            F.get(text_words, position + n - 1).alias(f"word{n}") for n in (1, 2, 3)
        )
        return F.struct(*fields, position.alias("position"))

    return F.sort_array(F.transform(positions, get_trigram))


def _count_words_in_repeats(windows: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        current = F.get(windows, index)
        previous = F.get(windows, index - 1)
        third, second, first = (
            current[f"word{n}"] == previous[f"word{n}"] for n in (3, 2, 1)
        )
        return third & second & first

    def get_word_positions(index: Column) -> Column:
        starts = [F.get(windows, index - lag)["position"] for lag in (0, 1)]
        return F.array(*(start + offset for start in starts for offset in range(3)))

    dup_indices = F.filter(F.sequence(F.lit(1), F.size(windows)), equals_previous)
    return F.size(
        F.array_distinct(F.flatten(F.transform(dup_indices, get_word_positions)))
    )
