import pytest

DOCS = "doc_id long, text string, shard string, score string, fp string, key string"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents from (doc_id, text) pairs, with columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "a", "b", "c", "d") for i, text in rows], DOCS)

    return make
