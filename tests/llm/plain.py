"""Run the reference SQL for the corpus queries in DuckDB."""

from collections.abc import Callable
from importlib.resources import files

import duckdb
import pyarrow as pa


def run_reference_sql(query: Callable, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        statement = (files("tillbook.llm") / "sql" / f"{query.__name__}.sql").read_text(
            "utf-8"
        )
        return connection.sql(statement).to_arrow_table()
