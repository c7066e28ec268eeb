"""Helpers for building small synthetic corpora and comparing queries with their reference SQL."""

import random
from collections import Counter

import duckdb

from tests.support import collect_row_counts

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, rows):
    """Create a documents DataFrame from tuples of id, text and optionally language and source."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df, *column_names):
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*column_names, "a.b"))
    )


def random_words(count, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def expected_components(nodes, edges):
    """Map each node of an undirected graph to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_equals_sql(df, sql, data_dir, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert collect_row_counts(df) == Counter(expected.fetchall())
