"""Helpers for comparing job output with a DuckDB reference query."""

import duckdb

from hopweave.sources.tables import TABLE_COLUMNS, table_path


def connect(data_dir, tables=TABLE_COLUMNS):
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table in tables:
        conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
    return conn


def assert_matches_sql(result, sql, data_dir, tables=TABLE_COLUMNS):
    """Assert that the Arrow table ``result`` has the same columns, types and rows as the output of ``sql``."""
    conn = connect(data_dir, tables)
    conn.register("found", result)
    conn.execute(f"CREATE TABLE wanted AS {sql}")

    def get_schema(table):
        columns = conn.execute(f"DESCRIBE {table}").fetchall()
        return [
            (name, data_type.removesuffix(" WITH TIME ZONE"))
            for name, data_type, *_ in columns
        ]

    assert get_schema("found") == get_schema("wanted")
    assert (
        conn.execute("FROM found EXCEPT ALL FROM wanted").fetchmany(5) == []
    ), "unexpected rows"
    assert (
        conn.execute("FROM wanted EXCEPT ALL FROM found").fetchmany(5) == []
    ), "missing rows"
