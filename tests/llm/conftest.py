import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from (id, text) pairs, with a column that operators don't know."""
    def build(rows, lang="en", source="web"):
        return spark.createDataFrame(
            [(i, t, lang, source, len(t or ""), "extra") for i, t in rows], DOCS)
    return build
