import os

import pytest

DOCUMENT = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, or from (doc_id, text) pairs."""

    def make(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in pairs], DOCUMENT).repartition(3)

    return make


@pytest.fixture(scope="session")
def sf():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
