"""Helpers for the corpus operators: small document tables with odd rows."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture
def by_id():
    """Collects a result as a dictionary by doc_id."""
    return lambda df, key="doc_id": {row[key]: row.asDict() for row in df.collect()}
