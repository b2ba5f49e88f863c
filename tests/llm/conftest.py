"""The shared session and folders serve these tests, too."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture()
def docs(spark):
    from corpus import SCHEMA, odd_documents

    return spark.createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture()
def no_docs(spark):
    from corpus import SCHEMA

    return spark.createDataFrame([], SCHEMA)
