"""Test document ingestion. All documents, including the malformed ones, are synthetic."""

import json

from areapulse.feeds import BIKE, FEEDS, PARKING, ROAD
from areapulse.plans.dedup import deduplicate
from areapulse.plans.ingest import (
    DOCUMENTS,
    QUARANTINE,
    extract_documents,
    load_documents,
)
from areapulse.plans.operations import rejection_summary
from areapulse.plans.reload import reload_quarantined
from areapulse.sources.tables import EXTRA_FIELDS
from tests.support import (
    area_list,
    at,
    to_multiset,
    make_response_body,
    make_payload_df,
    collect_row_counts,
)


def lots(*codes, **members):
    return make_response_body(PRK_STTS=[{"PRK_CD": code, **members} for code in codes])


def test_extract_quarantines_invalid_documents_and_uses_last_fetch_as_batch_timestamp(
    spark, warehouse
):
    fetches = [
        (1, "A", at(10, 58), '{"CITYDATA": {"N": 1.50}}'),
        (1, "A", at(10, 59), None),
        (1, "A", at(10, 59), ""),
        (1, "A", at(10, 59), " "),
        (1, "a", at(11, 1), "{}"),
        (2, "A", at(9), make_response_body()),
    ]
    extract_documents(warehouse, make_payload_df(spark, fetches), area_list(spark, "A"))
    assert collect_row_counts(
        warehouse.read(DOCUMENTS), "fetch_id", "create_at", "content"
    ) == to_multiset((0, at(11, 1), '{"N":1.50}'), (5, at(9), "{}"))
    assert collect_row_counts(
        warehouse.read(QUARANTINE), "fetch_id", "reason", "content"
    ) == to_multiset(
        (1, "empty", None),
        (2, "empty", ""),
        (3, "malformed", " "),
        (4, "unlisted", "{}"),
    )


def test_quarantines_invalid_sections_and_loads_valid_records(spark, warehouse):
    body = make_response_body(
        PRK_STTS=[{"PRK_CD": "P"}, "stray", {}],
        SBIKE_STTS="closed",
        WEATHER_STTS={},
        sub_stts=[{}],
    )
    payloads_df = make_payload_df(
        spark, [(1, "A", at(10), body), (1, "A", at(10), body[:-1])]
    )
    areas_df = area_list(spark, "A")
    load_documents(warehouse, payloads_df, areas_df)

    assert collect_row_counts(
        warehouse.read(PARKING.table), "prk_cd", "area_cd"
    ) == to_multiset(("P", "A"), (None, "A"))
    for feed in set(FEEDS) - {PARKING}:
        df = warehouse.read(feed.table)
        assert (tuple(df.columns), df.collect()) == (feed.columns, [])
    assert collect_row_counts(
        warehouse.read(QUARANTINE), "section", "reason", "content"
    ) == to_multiset(
        ("PRK_STTS", "stray_elements", '[{"PRK_CD":"P"},"stray",{}]'),
        ("SBIKE_STTS", "scalar_section", '"closed"'),
        (None, "malformed", body[:-1]),
    )
    key_columns = ("area_id", "section", "reason")
    assert collect_row_counts(
        rejection_summary(payloads_df, areas_df), *key_columns
    ) == collect_row_counts(warehouse.read(QUARANTINE), *key_columns)


def test_flattens_records_into_string_columns(spark, warehouse):
    links = [{"LINK_ID": "L", "XYLIST": "길" * 70_000}]
    record = {
        "AREA_CD": "other",
        "CREATE_AT": "never",
        "AVG_ROAD_DATA": {
            "ROAD_MSG": {"TEXT": "x"},
            "ROAD_TRAFFIC_IDX": True,
            "ROAD_TRAFFIC_SPD": 17.25,
        },
        "ROAD_TRAFFIC_STTS": links,
    }
    payloads_df = make_payload_df(
        spark, [(1, "A", at(10), make_response_body(ROAD_TRAFFIC_STTS=record))]
    )
    load_documents(warehouse, payloads_df, area_list(spark, "A"), [ROAD])

    (row,) = warehouse.read(ROAD.table).collect()
    assert row[:6] == ("A", at(10), None, "true", "17.25", None)
    assert json.loads(row.road_traffic_stts) == links
    assert row.__fields__[7:] == ["avg_road_data_road_msg_text"]


def test_new_fields_evolve_table_schema(spark, warehouse):
    areas_df = area_list(spark, "A")
    load_documents(
        warehouse,
        make_payload_df(spark, [(1, "A", at(10), lots("old", GONE="1"))]),
        areas_df,
        [PARKING],
    )
    second_batch = [
        (
            2,
            "A",
            at(11),
            lots("nested", GATE={"HEIGHT": 2.1}, **{"ODD `name`, (x)": "y"}),
        ),
        (2, "A", at(11), lots("flat", Gate_Height="3")),
    ]
    load_documents(warehouse, make_payload_df(spark, second_batch), areas_df, [PARKING])

    parking_df = warehouse.read(PARKING.table)
    assert parking_df.columns == [
        *PARKING.columns,
        "gate_height",
        "gone",
        "odd `name`, (x)",
    ]
    assert {row.prk_cd: row[-3:] for row in parking_df.collect()} == {
        "old": (None, "1", None),
        "nested": ("2.1", None, "y"),
        "flat": ("3", None, None),
    }


def test_arbitrary_field_names_produce_valid_columns(spark, warehouse):
    field_names = ["", "*", "a b", "a`b", "further", "_hour", "요금"]
    payloads_df = make_payload_df(
        spark,
        [(1, "A", at(10), lots("P", **{name.upper(): name for name in field_names}))],
    )
    load_documents(warehouse, payloads_df, area_list(spark, "A"), [PARKING])
    deduplicate(warehouse, keep_late_columns=True)
    (row,) = warehouse.read(PARKING.table).collect()
    assert [row[name] for name in field_names] == field_names


def test_loads_each_batch_exactly_once_per_table(spark, warehouse):
    body = make_response_body(
        PRK_STTS={"PRK_CD": "P"}, SBIKE_STTS=[{"SBIKE_SPOT_ID": "S"}, 1]
    )
    first_batch = [(5, "A", at(10), body), (5, "A", at(10), body), (5, "A", at(10), "")]
    all_fetches = [*first_batch, (9, "A", at(11), body), (2, "A", at(12), body)]
    areas_df = area_list(spark, "A")
    load_documents(warehouse, make_payload_df(spark, first_batch), areas_df, [PARKING])
    load_documents(
        warehouse, make_payload_df(spark, all_fetches), areas_df, [PARKING, BIKE]
    )
    version = warehouse.snapshot().version
    load_documents(
        warehouse, make_payload_df(spark, all_fetches), areas_df, [PARKING, BIKE]
    )

    assert warehouse.snapshot().version == version
    for feed in (PARKING, BIKE):
        assert collect_row_counts(
            warehouse.read(feed.table), "create_at"
        ) == to_multiset((at(10),), (at(10),), (at(11),), (at(12),))
    assert collect_row_counts(warehouse.read(QUARANTINE), "reason") == {
        ("empty",): 1,
        ("stray_elements",): 4,
    }


def test_late_arriving_documents_use_original_batch_timestamp(spark, warehouse):
    fetches = [(7, "A", at(10, minute), lots(str(minute))) for minute in range(8)]
    areas_df = area_list(spark, "A")
    payloads_df = make_payload_df(spark, fetches)
    for predicate in (
        "fetch_id < 2",
        "fetch_id BETWEEN 4 AND 5",
        "fetch_id < 2",
        "true",
    ):
        load_documents(warehouse, payloads_df.filter(predicate), areas_df, [PARKING])
    assert collect_row_counts(
        warehouse.read(PARKING.table), "prk_cd", "create_at"
    ) == to_multiset(*((str(n), at(10, 1)) for n in range(8)))


def test_very_wide_document_does_not_block_current_or_next_batch(spark, warehouse):
    fields = {f"M{index}": index for index in range(10_001)}
    fetches = [
        (1, "A", at(10), lots("wide", MANY=fields)),
        (1, "A", at(10), lots("good")),
        (2, "A", at(11), lots("next")),
    ]
    for available_fetches in (fetches[:2], fetches):
        load_documents(
            warehouse,
            make_payload_df(spark, available_fetches),
            area_list(spark, "A"),
            [PARKING],
        )

    extra_fields_by_lot = dict(
        warehouse.snapshot().read(PARKING.table, ["prk_cd", EXTRA_FIELDS]).collect()
    )
    assert extra_fields_by_lot == {
        "wide": {f"many_m{index}": str(index) for index in range(10_001)},
        "good": {},
        "next": {},
    }
    deduplicate(warehouse)
    assert warehouse.read(PARKING.table).count() == 3


def test_flattens_deeply_nested_section_without_affecting_other_sections(
    spark, warehouse
):
    nested_json = '{"N":' * 1200 + "1" + "}" * 1200
    body = f'{{"CITYDATA": {{"PRK_STTS": {{"PRK_CD": "P"}}, "SBIKE_STTS": {nested_json}}}}}'
    load_documents(
        warehouse,
        make_payload_df(spark, [(1, "A", at(10), body)]),
        area_list(spark, "A"),
        [PARKING, BIKE],
    )
    assert collect_row_counts(warehouse.read(PARKING.table), "prk_cd") == to_multiset(
        ("P",)
    )
    assert collect_row_counts(
        warehouse.read(BIKE.table), "_".join("n" * 1200)
    ) == to_multiset(("1",))
    assert warehouse.read(QUARANTINE).isEmpty()


def test_column_name_collision_quarantines_value_and_loads_row(spark, warehouse):
    fields = {
        "prk_nm": "lower",
        "ROAD": {"ADDR": "nested"},
        "AREA_CD": "own",
        "lat": None,
        "A": {"B": None},
        "A_B": 1,
        "a_b": 2,
    }
    load_documents(
        warehouse,
        make_payload_df(spark, [(1, "A", at(10), lots("P", **fields))]),
        area_list(spark, "A"),
        [PARKING],
    )
    assert collect_row_counts(
        warehouse.read(PARKING.table), "area_cd", "prk_nm", "road_addr", "a_b"
    ) == to_multiset(("A", None, None, "1"))
    colliding_fields = [("prk_nm", "lower"), ("ROAD.ADDR", "nested"), ("a_b", "2")]
    expected = to_multiset(
        *(("PRK_STTS", "displaced_member", *field) for field in colliding_fields)
    )
    assert (
        collect_row_counts(
            warehouse.read(QUARANTINE), "section", "reason", "path", "content"
        )
        == expected
    )


def test_reloads_quarantined_documents_exactly_once_after_area_is_listed(
    spark, warehouse
):
    area_changes = [
        ("A", at(10, 5), "add"),
        ("B", at(9), "add"),
        ("B", at(9), "remove"),
        ("B", at(10, 6), "add"),
        ("C", "1", "add"),
    ]
    unlisted_body = make_response_body(
        PRK_STTS={"PRK_CD": "b", "NEW": 1}, SBIKE_STTS="closed"
    )
    fetches = [
        (1, "A", at(10), lots("a")),
        (1, "B", at(10), unlisted_body),
        (1, "B", at(10), "{"),
        (1, "C", at(10, 5), lots("c")),
    ]
    area_changes = spark.createDataFrame(
        area_changes, "area_id string, changed_at string, action string"
    )
    load_documents(
        warehouse, make_payload_df(spark, fetches), area_changes, [PARKING, BIKE]
    )
    assert collect_row_counts(warehouse.read(QUARANTINE), "reason") == {
        ("unlisted",): 3
    }

    for _ in range(2):
        reload_quarantined(warehouse, area_list(spark, "B"))
        load_documents(
            warehouse,
            make_payload_df(spark, fetches),
            area_list(spark, "B"),
            [PARKING, BIKE],
        )
    loaded = collect_row_counts(
        warehouse.read(PARKING.table), "prk_cd", "create_at", "new"
    )
    assert loaded == to_multiset(("a", at(10, 5), None), ("b", at(10, 5), "1"))
    quarantined = collect_row_counts(warehouse.read(QUARANTINE), "area_id", "reason")
    assert quarantined == to_multiset(
        ("B", "scalar_section"), ("B", "malformed"), ("C", "unlisted")
    )
    assert warehouse.snapshot().version == 2


def test_content_does_not_leak_between_documents_in_same_task(spark, warehouse):
    bodies = [
        lots(str(index)) if index % 3 else f"broken {index}" for index in range(2000)
    ]
    bodies[1] = '{"CITYDATA": ' + "[" * 100_000
    payloads_df = make_payload_df(spark, [(1, "A", at(10), body) for body in bodies])
    load_documents(warehouse, payloads_df, area_list(spark, "A"), [PARKING])

    malformed_ids = [1, *range(0, 2000, 3)]
    assert collect_row_counts(
        warehouse.read(QUARANTINE), "fetch_id", "content"
    ) == to_multiset(*((i, bodies[i]) for i in malformed_ids))
    assert collect_row_counts(warehouse.read(PARKING.table), "prk_cd") == to_multiset(
        *((str(i),) for i in range(2000) if i not in malformed_ids)
    )


def test_empty_input_creates_empty_tables(spark, warehouse):
    load_documents(warehouse, make_payload_df(spark, []), area_list(spark), [PARKING])
    assert (
        warehouse.read(PARKING.table).collect()
        == warehouse.read(QUARANTINE).collect()
        == []
    )


def test_results_are_unchanged_when_inputs_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("areapulse.operators.layout.BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("areapulse.operators.ledger._MOST_BATCHES_IN_FILTER", 0)
    payloads_df = make_payload_df(
        spark, [(1, "A", at(10), lots("P")), (1, "B", at(11), lots("Q"))]
    )
    load_documents(warehouse, payloads_df, area_list(spark, "A", "C"), [PARKING])
    assert collect_row_counts(
        warehouse.read(PARKING.table), "prk_cd", "create_at"
    ) == to_multiset(("P", at(11)))
    assert collect_row_counts(
        warehouse.read(QUARANTINE), "area_id", "reason"
    ) == to_multiset(("B", "unlisted"))
