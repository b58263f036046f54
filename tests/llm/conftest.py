"""Fixtures that make small inputs exercise the code paths used for large data."""

import pytest

from tests.llm.corpora import LARGE_DATA_CONF
from tillbook.llm import batches
from tillbook.operators import joins
from tillbook.session import temporary_settings


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield
