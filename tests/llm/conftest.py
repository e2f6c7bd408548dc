import pytest

from tests.support.tables import read_records


@pytest.fixture(scope="session")
def corpus(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_docs(corpus):
    return sorted(read_records(corpus, "documents"), key=lambda doc: doc["doc_id"])


@pytest.fixture(scope="session")
def corpus_texts(corpus_docs):
    return [doc["text"] for doc in corpus_docs]
