"""Language identification for documents that may contain multiple languages.

Each word is assumed to come from one language, with a likelihood given by its letter trigrams.
Expectation-maximisation estimates each document's mixture weights, and a penalised likelihood
selects the number of languages (following Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import counts_to_offsets, ranges, chunk_texts
from barlake.llm.documents import make_temp_column_names, text_or_empty

UNDETERMINED = "und"
_BUCKET_BITS = 17
# Odd multipliers that hash the three letters of a trigram.
_TRIGRAM_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Weight for smoothing each language towards the mean of all, so no trigram has zero probability.
_LOANWORD_PROBABILITY = 0.02
# Scripts without spaces are split into words of this many letters.
_MAX_WORD_LENGTH = 16
_SLICE_BYTES = 1 << 18
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each hashed trigram (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 256) -> "LanguageModel":
        """Fit on texts with a non-null ``lang``, pre-aggregating trigram counts before the shuffle.

        The model takes half a megabyte per language and is broadcast, so more than
        ``max_languages`` labels raise an error. Languages whose texts have no letters are skipped.
        """
        labelled = docs.filter(F.col("lang").isNotNull())
        labelled = labelled.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        )
        if labelled.select("lang").distinct().count() > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        counts = labelled.mapInArrow(
            _count_trigrams, "lang string, bucket long, n long"
        )
        totals = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
        languages = sorted(totals["lang"].unique().to_pylist())
        lang_idx = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        lang_probs = np.zeros((len(languages), 1 << _BUCKET_BITS))
        lang_probs[lang_idx, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        lang_probs /= lang_probs.sum(axis=1, keepdims=True)
        mean_probs = (lang_probs.sum(axis=0) + 0.5**_BUCKET_BITS) / (len(languages) + 1)
        smoothed = (
            1 - _LOANWORD_PROBABILITY
        ) * lang_probs + _LOANWORD_PROBABILITY * mean_probs
        return cls(tuple(languages), np.log(smoothed).astype(np.float32))

    def identify(
        self, docs: DataFrame, penalty: float = 1.0, n_steps: int = 10
    ) -> DataFrame:
        """Add ``languages`` (lang and share of the words, largest first), ``lang_pred``, ``score``.

        Each additional language must raise the log likelihood by ``penalty`` times the logarithm
        of the word count. ``lang_pred`` is the language with the largest share, with ties broken by
        name. ``score`` is that share times the probability that no excluded language fits better.

        Each row is classified independently on its full text. A text that is null or has no
        letters gets ``und``, a score of 0 and no languages, as does every text if the model has no
        languages. Existing columns with the same names are overwritten.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        @F.arrow_udf(_RESULT_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_codes = _letter_codes()
            for batch in batches:
                for texts in chunk_texts(batch, _SLICE_BYTES):
                    word_loglik, n_words = _word_log_likelihoods(
                        texts, letter_codes, broadcast_log_probs.value
                    )
                    weights = np.zeros((len(labels), len(texts)))
                    scores = np.zeros(len(texts))
                    if word_loglik.size:
                        has_words = n_words > 0
                        mixtures = select_mixtures(
                            word_loglik, n_words[has_words], penalty, n_steps
                        )
                        weights[:-1, has_words], scores[has_words] = mixtures
                    yield _describe(weights, scores, labels)

        (result_col,) = make_temp_column_names(docs, "result")
        fields = {
            name: F.col(result_col)[name]
            for name in ("lang_pred", "score", "languages")
        }
        return (
            docs.withColumn(result_col, predict(text_or_empty()))
            .withColumns(fields)
            .drop(result_col)
        )


def select_mixtures(
    word_loglik: np.ndarray, n_words: np.ndarray, penalty: float, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights (language by document) and scores from log likelihoods (language by word).

    Languages are added in descending order of their weight in the full mixture. That mixture's
    likelihood is an upper bound for any subset, so the search stops for a document once the
    possible gain no longer exceeds the penalty for another language.
    """
    likelihoods = np.exp(word_loglik - word_loglik.max(axis=0))
    monolingual_loglik = _sum_by_document(
        word_loglik - word_loglik.max(axis=0), n_words
    )
    full_weights, upper_bound = _fit_mixture_weights(
        likelihoods, n_words, np.ones(monolingual_loglik.shape, bool), n_steps
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    lang_penalty = penalty * np.log1p(n_words)
    weights = (
        np.arange(len(monolingual_loglik))[:, None] == monolingual_loglik.argmax(axis=0)
    ).astype(float)
    best_loglik = monolingual_loglik.max(axis=0)
    for n_extra in range(1, len(monolingual_loglik)):
        is_active = upper_bound - n_extra * lang_penalty > best_loglik
        if not is_active.any():
            break
        active_likelihoods = likelihoods[:, np.repeat(is_active, n_words)]
        trial_weights, trial_loglik = _fit_mixture_weights(
            active_likelihoods,
            n_words[is_active],
            ranks[:, is_active] <= n_extra,
            n_steps,
        )
        trial_loglik -= n_extra * lang_penalty[is_active]
        is_better = trial_loglik > best_loglik[is_active]
        improved_idx = np.flatnonzero(is_active)[is_better]
        weights[:, improved_idx], best_loglik[improved_idx] = (
            trial_weights[:, is_better],
            trial_loglik[is_better],
        )
    excluded_odds = np.where(
        weights == 0, np.exp(monolingual_loglik - best_loglik), 0.0
    ).sum(axis=0)
    return weights, np.minimum(weights.max(axis=0), 1.0) / (1 + excluded_odds)


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_words: np.ndarray, lang_mask: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on all documents at once; return weights and log likelihoods."""
    starts = counts_to_offsets(n_words)[:-1]
    weights = lang_mask / lang_mask.sum(axis=0)
    joint = np.repeat(weights.astype(np.float32), n_words, axis=1) * likelihoods
    for _ in range(n_steps):
        weights = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / n_words
        joint = np.repeat(weights.astype(np.float32), n_words, axis=1) * likelihoods
    return weights, _sum_by_document(np.log(joint.sum(axis=0)), n_words)


def _sum_by_document(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        values.astype(float), counts_to_offsets(n_words)[:-1], axis=-1
    )


def _letter_codes() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(0x110000, dtype="<u4")
    return codes * np.strings.isalpha(codes.view("<U1"))


def _hash_trigrams(
    texts: pa.Array, letter_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter.

    Returns the hash buckets, plus the length and text index of each run of letters.
    """
    lowered = pc.utf8_lower(texts)
    joined = f" {' '.join(lowered.to_pylist())} ".encode("utf-32-le")
    codes = letter_codes.take(np.frombuffer(joined, "<u4"))
    first, second, third = map(np.uint32, _TRIGRAM_FACTORS)
    hashes = codes[:-2] * first + codes[1:-1] * second + codes[2:] * third
    is_letter = codes > 0
    run_bounds = np.flatnonzero(is_letter[1:] != is_letter[:-1])
    text_ends = np.cumsum(pc.utf8_length(lowered).to_numpy() + 1)
    doc_idx = np.searchsorted(text_ends, run_bounds[::2], side="right")
    return (
        hashes[is_letter[1:-1]] >> (32 - _BUCKET_BITS),
        run_bounds[1::2] - run_bounds[::2],
        doc_idx,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_codes = _letter_codes()
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for texts in chunk_texts(lang_texts, _SLICE_BYTES):
                counts += np.bincount(
                    _hash_trigrams(texts, letter_codes)[0], minlength=len(counts)
                )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def _word_log_likelihoods(
    texts: pa.Array, letter_codes: np.ndarray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihoods (language by word) and the word count of each text."""
    buckets, run_lengths, doc_idx = _hash_trigrams(texts, letter_codes)
    words_per_run = -(-run_lengths // _MAX_WORD_LENGTH)
    starts = ranges(
        counts_to_offsets(run_lengths)[:-1], words_per_run, _MAX_WORD_LENGTH
    )
    buckets = buckets.astype(np.intp)
    sums = np.array([np.add.reduceat(row.take(buckets), starts) for row in log_probs])
    # Each letter appears in three trigrams, so divide by 3 to avoid triple-counting it.
    return sums / 3, np.bincount(doc_idx, words_per_run, len(texts)).astype(np.int64)


def _describe(
    weights: np.ndarray, scores: np.ndarray, labels: pa.Array
) -> pa.StructArray:
    lang_idx, doc_idx = np.nonzero(weights)
    order = np.lexsort((lang_idx, -weights[lang_idx, doc_idx], doc_idx))
    lang_shares = pa.StructArray.from_arrays(
        [labels.take(lang_idx[order]), pa.array(weights[lang_idx, doc_idx][order])],
        ["lang", "share"],
    )
    n_languages = np.count_nonzero(weights, axis=0)
    pred_idx = np.where(n_languages > 0, weights.argmax(axis=0), len(labels) - 1)
    return pa.StructArray.from_arrays(
        [
            labels.take(pred_idx),
            pa.array(scores),
            pa.ListArray.from_arrays(counts_to_offsets(n_languages), lang_shares),
        ],
        ["lang_pred", "score", "languages"],
    )
