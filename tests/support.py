"""Helpers for building small test tables and comparing results."""

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from areapulse.feeds import FEEDS, LIST_COLUMNS


def at(hour, minute=0, day=1):
    """Return a timestamp string in January 2025."""
    return f"2025-01-{day:02d}-{hour:02d}:{minute:02d}:00"


def make_string_table(columns, rows):
    unknown_columns = {name for row in rows for name in row} - set(columns)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in columns])
    )


def make_bronze_df(spark, feed, rows, late_columns=()):
    """Build a bronze DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        make_string_table([*feed.columns, *late_columns], rows)
    )


def append(warehouse, feed, df):
    with warehouse.change() as transaction:
        transaction.append(feed.table, df)


def area_list(spark, *area_ids):
    return spark.createDataFrame(
        make_string_table(
            ["area_id", "area_name"], [{"area_id": area} for area in area_ids]
        )
    )


def make_response_body(**sections):
    return json.dumps(
        {"STATUS": {"CODE": "OK"}, "CITYDATA": sections}, ensure_ascii=False
    )


def make_payload_table(fetches):
    """Build a payload table from ``(batch_id, area_id, fetched_at, body)`` tuples, using the index as ``fetch_id``."""
    id_fields = [("fetch_id", pa.int64()), ("batch_id", pa.int64())]
    schema = pa.schema(
        [
            *id_fields,
            *((name, pa.string()) for name in ("area_id", "fetched_at", "body")),
        ]
    )
    rows = [
        dict(zip(schema.names, (index, *fetch), strict=True))
        for index, fetch in enumerate(fetches)
    ]
    return pa.Table.from_pylist(rows, schema)


def make_payload_df(spark, fetches):
    return spark.createDataFrame(make_payload_table(fetches))


def append_table_file(data_dir, table_name, table):
    """Append one Parquet file to ``table_name`` in the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_area_list(data_dir, *area_ids):
    append_table_file(
        data_dir,
        "area_list",
        make_string_table(
            ["area_id", "area_name"], [{"area_id": area} for area in area_ids]
        ),
    )


def collect_row_counts(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def to_multiset(*rows):
    return Counter(rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def query(sql, data_dir):
    """Run DuckDB SQL against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in (
            "area_list",
            "area_list_changes",
            "area_payloads",
            *(feed.table for feed in FEEDS),
        ):
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', union_by_name = true)"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = query(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    actual = _sort_rows(columns, df.collect())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        actual, _sort_rows(columns, expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(columns, rows):
    rows = [
        tuple(
            _normalize_json(value) if name in LIST_COLUMNS else value
            for name, value in zip(columns, row, strict=True)
        )
        for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _normalize_json(text):
    try:
        return json.dumps(json.loads(text))
    except (TypeError, ValueError):
        return text


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
