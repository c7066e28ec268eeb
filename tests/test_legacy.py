"""Test importing tables from the legacy loader. All rows, including the malformed ones, are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areapulse.feeds import BIKE, CHARGER
from areapulse.functions.printed_lists import to_json
from areapulse.plans.legacy import UNREADABLE_LISTS, import_legacy
from areapulse.sources.tables import Transaction
from tests.support import (
    at,
    to_multiset,
    make_bronze_df,
    get_executed_plan,
    collect_row_counts,
)

TEXTS = st.text() | st.text("'\"\\ Noe\n")
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS
)


@settings(deadline=None)
@given(
    st.lists(
        st.recursive(
            SCALARS,
            lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
            max_leaves=10,
        )
    )
)
def test_to_json_round_trips_list_repr(value):
    assert json.loads(to_json(repr(value))[0]) == value


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "None",
        "{'a': 1}",
        "['cut",
        "[1] ]",
        "[nan]",
        "[null]",
        "[(1,)]",
        "['\\x']",
    ],
)
def test_to_json_returns_none_for_invalid_input(text):
    assert to_json(text) is None


def test_import_converts_values_reports_counts_and_is_idempotent(spark, warehouse):
    connectors = [
        {"A": 'it\'s \\ "None"', "B": None, "C": {"D": "nested"}, "E": "길" * 70_000},
        True,
    ]
    stations = [
        {
            "stat_id": "None",
            "area_cd": "nan",
            "create_at": "None",
            "stat_nm": "none",
            "charger_details": repr(connectors),
        },
        *[{"area_cd": "A", "create_at": at(1), "charger_details": "[{'cut"}] * 2,
        {"create_at": at(2), "charger_details": "nan"},
    ]
    legacy_tables = {
        CHARGER: make_bronze_df(spark, CHARGER, stations),
        BIKE: make_bronze_df(spark, BIKE, [{"late": "nan"}], ["late"]),
    }
    for _ in range(2):
        report = {
            row[:2]: row[2:]
            for row in import_legacy(warehouse, legacy_tables, "old").collect()
        }

    rows = warehouse.read(CHARGER.table).orderBy("create_at").collect()
    assert [row.charger_details for row in rows[:3]] == ["[{'cut", "[{'cut", None]
    assert (
        rows[3][:4] == (None, None, "None", "none")
        and json.loads(rows[3].charger_details) == connectors
    )
    assert report[CHARGER.table, "charger_details"] == (3, 1, 1, 2, 1, 210_013)
    assert report[BIKE.table, "late"] == (0, 1, 0, 0, 0, 0) and len(rows) == 4
    assert collect_row_counts(warehouse.read(UNREADABLE_LISTS)) == to_multiset(
        *[(CHARGER.table, "A", at(1), "charger_details", "[{'cut", "old")] * 2
    )


def test_import_does_not_cache_tables_or_reparse_lists(spark, warehouse, monkeypatch):
    plans, original_append = [], Transaction.append

    def capture_plan_and_append(transaction, name, df):
        plans.append(get_executed_plan(df))
        original_append(transaction, name, df)

    monkeypatch.setattr(Transaction, "append", capture_plan_and_append)
    legacy_tables = {
        CHARGER: make_bronze_df(spark, CHARGER, [{"charger_details": "[None]"}]),
        BIKE: make_bronze_df(spark, BIKE, [{}]),
    }
    import_legacy(warehouse, legacy_tables, "old")
    assert plans and not any(
        "InMemoryTableScan" in plan or "ArrowEvalPython" in plan for plan in plans
    )
    assert collect_row_counts(
        warehouse.read(CHARGER.table), "charger_details"
    ) == to_multiset(("[null]",))
