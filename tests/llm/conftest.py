import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
DOCUMENT = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row INT, size STRING"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts or (doc_id, text, lang, source) rows; the last two columns clash with names used inside."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", ROOT)

    def make(*rows):
        full = [row if isinstance(row, tuple) else (n, row, "en", "a") for n, row in enumerate(rows)]
        return spark.createDataFrame([(*row, len(row[1] or ""), 7, "x") for row in full], DOCUMENT)
    return make
