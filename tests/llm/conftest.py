import pytest

from zonelake.llm.corpus import read_documents


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the sample corpus texts keyed by document ID."""
    return dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
