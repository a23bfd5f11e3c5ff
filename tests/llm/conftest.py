"""Fixtures for the corpus operators: a local session whose workers find the package."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, site int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents, with columns whose names the operators use inside."""

    def build(rows):
        full = [(i, t, "en", s, None if t is None else len(t), "x", 1) for i, t, s in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
