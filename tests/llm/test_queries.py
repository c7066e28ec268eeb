"""Run every query through the CLI on empty tables and on tables with conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from areapulse.llm import queries
from areapulse.llm.__main__ import main
from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns

QUERY_NAMES = [
    name.removeprefix("run_") for name in vars(queries) if name.startswith("run_")
]
CONFLICTING_COLUMNS = """
    block component_id digest held_out host keep_id kept key lang_pred length n_chars n_links offset path piece position
    rule score selected shard size slot spans start vector verdict weight
""".split()

TABLES = {
    "documents": (
        DOCUMENT_SCHEMA,
        [
            (1, "one text", "aa", "a"),
            (1, "one text", "aa", "a"),
            (None, None, None, None),
        ],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(1, "s://a.org/", "<p>x")] * 2 + [(None, None, None)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (None, None)],
    ),
}


@pytest.mark.parametrize("row_count", [0, 3])
def test_every_query_returns_one_row_per_input_row(spark, tmp_path, row_count):
    for name, (schema, rows) in TABLES.items():
        input_df = with_conflicting_columns(
            spark.createDataFrame(rows[:row_count], schema), *CONFLICTING_COLUMNS
        )
        input_df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def run_query(name):
        main([name, "--input", str(tmp_path), "--output", str(tmp_path / name)])
        return spark.read.parquet(str(tmp_path / name)).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(QUERY_NAMES, pool.map(run_query, QUERY_NAMES), strict=True))
    assert {name: len(rows) for name, rows in results.items()} == dict.fromkeys(
        QUERY_NAMES, row_count
    )
    assert not any("clash" in tuple(row) for rows in results.values() for row in rows)
    assert (
        sorted(row.n_links for row in results["embedding_duplicates"])
        == [0, 1, 1][:row_count]
    )
