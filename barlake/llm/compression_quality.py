"""Compression-based document quality classifier.

Zstandard dictionaries are trained on labelled good and bad examples. A document's savings rate
(its *advantage*) is the number of bytes saved by compressing with the good dictionaries instead of
the bad ones, per byte of text. Scoring takes one pass over the corpus, with no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.calibration import Calibration
from barlake.llm.documents import sample_by_id, text_or_empty

# Compress in chunks; otherwise a long text would match against itself instead of the dictionary.
_CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 3
# Smooth with this many bytes at the median savings rate so short texts don't get extreme scores.
_PRIOR_BYTES = 100

DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """Pairs of (bad, good) dictionaries and a calibration from mean savings rate to probability."""

    dictionaries: tuple[DictionaryPair, ...]
    typical_advantage: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_example_bytes: int = 32768,
        dictionary_bytes: int = 32768,
        n_folds: int = 3,
    ) -> "CompressionClassifier":
        """Train on the documents referenced by ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Samples at most ``max_examples`` untruncated texts by id hash, skipping any longer than
        ``max_example_bytes``. One dictionary pair is trained with each fold held out, and the
        score is calibrated on the out-of-fold savings rates.

        Null ids, invalid labels and empty texts are ignored; an id with both labels counts as bad.
        If a class has too few examples, the model predicts the smoothed fraction of good examples
        (0.5 with no examples).
        """
        texts, is_good = _labelled_sample(docs, labels, max_examples, max_example_bytes)
        if min(is_good.sum(), (~is_good).sum()) < 2:
            return cls((), 0.0, Calibration.fit(np.zeros(len(is_good)), is_good))
        folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % n_folds
        pairs, savings = [], np.zeros(len(texts))
        for fold in range(n_folds):
            is_train = folds != fold
            pairs.append(
                _train_dictionary_pair(
                    texts[is_train & ~is_good],
                    texts[is_train & is_good],
                    dictionary_bytes,
                )
            )
            savings[~is_train] = list(
                map(_make_savings_scorer(pairs[-1:]), texts[~is_train])
            )
        sizes = np.array([len(text) for text in texts])
        median_rate = float(np.median(savings / sizes))
        return cls(
            tuple(pairs),
            median_rate,
            Calibration.fit(
                _smoothed_savings_rate(savings, sizes, median_rate), is_good
            ),
        )

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (probability of good quality) and ``predicted`` (1 if >= ``threshold``).

        Each row is scored independently on its full text, so duplicate rows and null ids need no
        special handling. Null or empty text scores 0. Existing columns with these names are
        replaced.
        """

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_savings = _make_savings_scorer(self.dictionaries)
            for batch in batches:
                texts = (text.as_py() for text in batch)
                savings, sizes = np.reshape(
                    [(compute_savings(text), len(text)) for text in texts], (-1, 2)
                ).T
                savings_rate = _smoothed_savings_rate(
                    savings, sizes, self.typical_advantage
                )
                yield pa.array(
                    np.where(sizes > 0, self.calibration.probability(savings_rate), 0.0)
                )

        scored = docs.withColumn("score", probability(text_or_empty().cast("binary")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")), threshold)
        return scored.filter(F.col("predicted") == 1).select("row.*")


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_example_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    texts = texts.filter(F.length("text").between(1, max_example_bytes))
    examples = texts.join(F.broadcast(sample_by_id(doc_labels, max_examples)), "doc_id")
    # Deduplicate texts to avoid leakage: a duplicate in another fold would compress too well.
    label_by_text = {
        bytes(row.text): row.good
        for row in sample_by_id(examples, max_examples).collect()
    }
    return np.array(list(label_by_text), dtype=object), np.array(
        list(label_by_text.values()), dtype=bool
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary_pair(
    bad_texts: Sequence[bytes], good_texts: Sequence[bytes], size: int
) -> DictionaryPair:
    samples = [
        [chunk for text in texts for chunk in _split_into_chunks(text)]
        for texts in (bad_texts, good_texts)
    ]
    try:
        dictionaries = [
            zstandard.train_dictionary(size, s, k=200, d=6, level=_COMPRESSION_LEVEL)
            for s in samples
        ]
    except zstandard.ZstdError:
        # Not enough training data; fall back to using the raw examples as dictionaries.
        return b"".join(bad_texts)[:size], b"".join(good_texts)[:size]
    return dictionaries[0].as_bytes(), dictionaries[1].as_bytes()


def _make_savings_scorer(pairs: Sequence[DictionaryPair]) -> Callable[[bytes], float]:
    """Build a function returning the mean bytes saved by the good dictionaries over the bad ones."""

    def make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
        ).compress

    compressors = [(make_compressor(bad), make_compressor(good)) for bad, good in pairs]

    def compute_savings(text: bytes) -> float:
        chunks = _split_into_chunks(text)
        savings = (
            len(bad(chunk)) - len(good(chunk))
            for bad, good in compressors
            for chunk in chunks
        )
        return sum(savings) / max(len(pairs), 1)

    return compute_savings


def _smoothed_savings_rate(
    savings: np.ndarray, sizes: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (savings + _PRIOR_BYTES * prior_rate) / (sizes + _PRIOR_BYTES)
