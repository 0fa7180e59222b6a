"""Small synthetic test corpora, with text generated from random syllables."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ta ri mo ne ka lu so pi".split(),
    "bb": "sch ung keit ber ach zü ö tz".split(),
    "cc": "да не ко ли про ст вы жи".split(),
}
# Column names that the operators use for outputs and intermediate values.
CONFLICTING_COLUMNS = """
    score predicted spans redacted kept keep_id key body page bucket slot size target copies taken
    row _row first _first block start end length anchor seed tokens digest n_rows n_words words
    _words _result _candidates _trigger0 span languages doc_order doc_version stripe copy total
    trusted quality good chains a.b
""".split()


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = Random(f"{lang}{seed}")
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def junk(seed: int, n_words: int) -> str:
    return " ".join(f"{word.upper()}$$$" for word in prose(seed, n_words).split())


def replace_every_nth_word(text: str, n: int, prefix: str = "changed") -> str:
    """Replace every nth word with ``prefix`` followed by the word's index."""
    words = text.split()
    return " ".join(
        f"{prefix}{i}" if i % n == n - 1 else word for i, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, null ids and duplicate rows and ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, prose(904, 60_000)),
        (905, "x" * 200_000),
        (906, "12 " * 30_000),
        *[(907, prose(907, 80))] * 2,
        (908, prose(908, 80)),
        (908, prose(909, 70)),
        (None, prose(910, 60)),
        (None, prose(907, 80)),
        (None, None),
        (-5, "É\u00a0\U0001f600 \x00\x1c  one"),
    ]


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, lang[, source]]) tuples. Missing fields are null."""
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None, None)[:5] for row in rows]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows_nulls_last(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
