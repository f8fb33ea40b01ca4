import pytest

from tests.building import LARGE_DATA_SETTINGS, settings
from tests.llm.corpora import edge_case_documents, edge_case_embeddings, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=edge_case_documents(),
        embeddings=edge_case_embeddings(),
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and spread small inputs across several partitions and Arrow batches."""
    small_batch_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, LARGE_DATA_SETTINGS | small_batch_settings):
        yield
