import pytest

from salesflow.llm.reports import read_corpus_table
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from row tuples, or from texts assigned IDs from 0."""

    def create_documents_df(rows):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        padded_rows = [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]
        return (
            spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(2).checkpoint()
        )

    return create_documents_df


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir):
    return read_corpus_table(spark, sample_dir).collect()
