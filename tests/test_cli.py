"""End-to-end CLI tests, from JSON Lines input to warehouse reports."""

import json

import pytest

from areapulse.cli import main
from tests.support import at, to_multiset, make_response_body, collect_row_counts


def write_jsonl(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in rows))


def write_landing_batch(landing_dir, batch_id, area_id, fetched_at):
    body = make_response_body(
        CHARGER_STTS={"STAT_ID": f"station {batch_id}", "LATE": batch_id}
    )
    fetch = {
        "fetch_id": batch_id,
        "batch_id": batch_id,
        "area_id": area_id,
        "fetched_at": fetched_at,
        "body": body,
    }
    write_jsonl(landing_dir / "area_payloads.jsonl" / f"{batch_id}.jsonl", [fetch])


def test_end_to_end_from_jsonl_to_reports(spark, warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_args = ["--warehouse", warehouse.root]
    write_jsonl(
        landing_dir / "area_list.jsonl",
        [{"area_id": "A", "area_name": "Old Town"}, {"area_id": "B"}],
    )
    write_landing_batch(landing_dir, 1, "A", at(10))
    main(["refresh", "--input", str(landing_dir), *warehouse_args])
    write_landing_batch(landing_dir, 2, "B", at(11))
    main(
        [
            "follow",
            "--input",
            str(landing_dir),
            *warehouse_args,
            "--per-area",
            "--keep-late-columns",
        ]
    )

    assert collect_row_counts(
        warehouse.read("silver_charger_traffic"), "charger_id"
    ) == to_multiset(("station 2",))
    assert collect_row_counts(
        warehouse.read("silver_charger_traffic_per_area"), "area_cd"
    ) == to_multiset(("A",), ("B",))
    assert collect_row_counts(
        warehouse.read("bronze_charger_stts"), "late"
    ) == to_multiset((None,), ("2",))

    main(
        [
            "query",
            "area_facility_counts",
            "--input",
            warehouse.root,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    assert collect_row_counts(counts_df, "area_name", "chargers") == to_multiset(
        ("Old Town", 1), (None, 1)
    )

    main(["sql", "SELECT max(stat_id) FROM bronze_charger_stts", *warehouse_args])
    assert "station 2" in capsys.readouterr().out
    main(["describe", *warehouse_args])
    assert (
        "| charger_id | string | Id of the charging station |"
        in capsys.readouterr().out
    )


def test_pipeline_steps_run_individually(warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_args = ["--warehouse", warehouse.root]
    write_landing_batch(landing_dir, 1, "A", at(10))
    for command, area_id in (("load", "other"), ("reload", "A")):
        write_jsonl(landing_dir / "area_list.jsonl", [{"area_id": area_id}])
        main([command, "--input", str(landing_dir), *warehouse_args])
    for command in ("dedup", "silver", "compact", "unused"):
        main([command, *warehouse_args])

    assert collect_row_counts(
        warehouse.read("silver_charger_traffic"), "charger_id"
    ) == to_multiset(("station 1",))
    assert f"{warehouse.root}/bronze_charger_stts/" in capsys.readouterr().out

    main(["expire", "--before", "2025-01-02", *warehouse_args])
    main(["load", "--input", str(landing_dir), *warehouse_args])
    assert warehouse.read("bronze_charger_stts").isEmpty()


def test_only_listed_queries_are_accepted(capsys):
    main(["list"])
    assert {"hourly_refresh", "feed_gaps", "stream_ingest"} <= set(
        capsys.readouterr().out.split()
    )
    with pytest.raises(SystemExit):
        main(["query", "id", "--input", "anywhere"])
