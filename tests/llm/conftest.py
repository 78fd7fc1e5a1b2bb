import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table whose extra columns carry names that operators use themselves."""

    def make(texts, ids=None, sources=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", s, 1, 2.0, "x") for i, t, s in zip(ids, texts, sources or ["a"] * len(texts))]
        schema = "doc_id long, text string, lang string, source string, size long, target double, slot string"
        return spark.createDataFrame(rows, schema)

    return make
