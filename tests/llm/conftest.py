"""Shared session and small invented documents for the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or full rows; the texts are made up for the tests."""

    def build(rows):
        full = [tuple(r) + ("en", "site", len(r[1] or ""))[len(r) - 2 :] for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build
