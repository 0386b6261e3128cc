import pytest

from porchlight.llm.tables import read_table


@pytest.fixture
def documents(spark):
    """Return a factory that builds a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: spark.createDataFrame(list(rows), "doc_id long, text string")


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    """Return the sample documents joined with their labels, keyed by ``doc_id``."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return {row.doc_id: row for row in docs.join(labels, "doc_id", "left").collect()}
