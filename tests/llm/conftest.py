import pytest

from barlake.llm.tokens import Tokenizer
from tests.llm.made_up import corpus, junk, prose
from tests.made_up import make_df


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def labelled(spark):
    """Return documents and their quality labels. Every third document is low quality."""
    quality_by_id = {doc_id: doc_id % 3 > 0 for doc_id in range(240)}
    rows = [
        (doc_id, (prose if is_good else junk)(doc_id, 60 + doc_id))
        for doc_id, is_good in quality_by_id.items()
    ]
    labels = make_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(is_good)) for doc_id, is_good in quality_by_id.items()],
    )
    return corpus(spark, rows), labels
