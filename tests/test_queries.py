"""Test registered queries against their reference SQL on typical, edge-case and empty tables."""

from pathlib import Path

import pytest

from tests.comparison import assert_query_matches_sql
from tillbook.operators import running
from tillbook.plain_sql import get_plain_sql
from tillbook.registry import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("tables", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    assert_query_matches_sql(spark, QUERIES[name], request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "name", ["last_click_attribution", "linear_attribution", "buyer_rfm"]
)
def test_query_matches_sql_when_skewed_groups_are_sliced(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(running, "SLICE_ROWS", 20)
    assert_query_matches_sql(spark, QUERIES[name], odd_data)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, odd_data, empty_data, name
):
    edge_case_result, empty_result = (
        QUERIES[name](spark, data).toArrow() for data in (odd_data, empty_data)
    )
    assert edge_case_result.num_rows > 0
    assert empty_result.num_rows == (
        edge_case_result.num_rows if name == "catalog_setup" else 0
    )
    assert empty_result.schema.types == edge_case_result.schema.types


def test_docs_list_every_query_with_its_summary():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in page
