"""Generate synthetic input tables with a high rate of nulls, ties, duplicates and malformed values."""

import json
import random
from datetime import datetime, timedelta

from areapulse.feeds import BIKE, FEEDS, PARKING
from tests.support import append_table_file, make_payload_table, make_string_table

# The range spans the Sunday-to-Monday boundary and the start of daylight saving time in the test session's time zone.
START, HOURS = datetime(2025, 3, 8, 20), 32

AREAS = ["A", "B", "C", "a", "", "None", None]
KEYS = [
    "K1",
    "K2",
    "K3",
    "k1",
    " K1",
    "한",
    "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}",
    "하",
    "",
    "None",
    None,
]
NUMBERS = ["1", "2", "3.5", "10", "010", "24", "60", "150"] * 3
NUMBERS += ["0", "-4", "", "-", "nan", "1,200", " 7", "1e2", None]
LEVELS = ["여유", "보통", "약간 붐빔", "붐빔", "붐빔", "붐빔", "약간붐빔", None]
WEATHER = ["없음", "비", "눈", "우박", None]
FLAGS = ["Y", "Y", "N", "N", "n", None]
NAMES = ["x", "y", "", None]
PERIODS = [
    "2025-03-09~2025-03-09",
    "2025-03-10~2025-03-08",
    "2025-02-30~2025-03-12",
    "2025-01-01~2025-01-02",
    None,
]
LONGITUDES = ["127.001", "127.0023", "127.0061", "127.1", "0", "181", "", None]
LATITUDES = ["37.001", "37.0017", "37.0049", "0", "91", None]
INVALID_TIMESTAMPS = [
    "",
    "2025-03-08 21:00:00",
    "2025-02-30-10:00:00",
    "2025-03-08-24:00:00",
]

LIST_COLUMN_FIELDS = {
    "charger_details": "charger_type charger_stat",
    "cmrcl_rsb": "rsb_lrg_ctgr rsb_mid_ctgr rsb_payment_cnt rsb_amt_min rsb_amt_max",
    "fcst_ppltn": "fcst_time fcst_congest_lvl fcst_ppltn_max",
    "road_traffic_stts": "link_id start_nd_cd end_nd_cd dist spd",
    "sub_detail": "sub_dir sub_arv_sec",
    "sub_faciinfo": "elvtr_nm use_yn",
    "fcst24hours": "fcst_time temp precpt_type",
    "news_list": "warn_val warn_stress announce_time",
}

# Candidate values for a column or JSON field, keyed by name suffix. NUMBERS is the default pool.
COLUMN_VALUE_POOLS = {
    ("area_cd",): AREAS,
    ("nd_cd",): [*map(str, range(40)), None],
    ("_id", "prk_cd", "event_nm", "sub_stn_nm"): KEYS,
    ("congest_lvl",): LEVELS,
    ("precpt_type",): WEATHER,
    ("charger_stat",): ["사용가능", "충전중", "점검중", None],
    ("pm25_index",): ["좋음", "나쁨", "매우나쁨", "매우 나쁨", None],
    ("sub_dir", "sub_stn_line"): ["1", "1", None],
    ("_yn",): FLAGS,
    ("_period",): PERIODS,
    ("_x", "lng"): LONGITUDES,
    ("_y", "lat"): LATITUDES,
    ("rates",): ["100"] * 12 + ["", None],
    (
        "_nm",
        "_place",
        "_type",
        "_ctgr",
        "_val",
        "_stress",
        "_msg",
        "announce_time",
    ): NAMES,
}
LATE_COLUMNS = {BIKE: ["sbike_ebike_cnt"], PARKING: ["ev_spot_cnt"]}


def write_input_tables(data_dir, row_count, seed=0):
    """Write all input tables, with ``row_count`` rows in each bronze table."""
    rng = random.Random(seed)

    def make_timestamp(hour):
        time = START + timedelta(hours=hour, minutes=rng.choice([0, 30]))
        return (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.05
            else f"{time:%Y-%m-%d-%H:%M:%S}"
        )

    def make_value(name, hour):
        if name in LIST_COLUMN_FIELDS:
            entries = [
                make_record(LIST_COLUMN_FIELDS[name].split(), hour)
                for _ in range(rng.randrange(5))
            ]
            return entries + rng.choice([[], [], [], [None], ["{}", 1]])
        for suffixes, values in COLUMN_VALUE_POOLS.items():
            if name.endswith(suffixes):
                return rng.choice(values)
        if name.endswith("_time"):
            time = f"{START + timedelta(hours=hour + rng.randint(-2, 3), minutes=20):%Y-%m-%d %H:%M}"
            return rng.choice([time] * 8 + [f"{time}:00", None])
        return rng.choice(NUMBERS)

    def make_record(field_names, hour):
        return {
            name.upper(): make_value(name, hour)
            for name in field_names
            if rng.random() < 0.95
        }

    def serialize_and_maybe_corrupt(content):
        text = json.dumps(
            content, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        return rng.choice([text] * 20 + [text[:-1], f"{text}]", "None", " ", "", None])

    def make_bronze_row(columns):
        hour = min(rng.randrange(HOURS + 3), HOURS)
        row = {
            name: (
                serialize_and_maybe_corrupt(make_value(name, hour))
                if name in LIST_COLUMN_FIELDS
                else make_value(name, hour)
            )
            for name in columns
        }
        return row | {"create_at": make_timestamp(hour)}

    def make_section(feed, hour):
        def make_entry():
            nested = {
                feed.nested
                or "NEW": make_record(["road_traffic_spd", "road_traffic_time"], hour),
                "BLANK": {},
            }
            return (
                make_record(
                    [name for name in feed.columns if name != "create_at"], hour
                )
                | nested
            )

        return rng.choice(
            [make_entry(), [make_entry(), make_entry()]] * 6
            + [[make_entry(), {}, None], [], {}, None, "", 0, "x", 2]
        )

    def make_fetch():
        batch_id = rng.randrange(8)
        hour = HOURS - 2 + batch_id // 2
        root = {
            feed.section: make_section(feed, hour)
            for feed in FEEDS
            if rng.random() < 0.9
        }
        return (
            batch_id,
            rng.choice(AREAS[:4]),
            make_timestamp(hour) if batch_id else "",
            serialize_and_maybe_corrupt({"CITYDATA": root}),
        )

    area_rows = [
        {"area_id": area, "area_name": rng.choice(NAMES)}
        for area in ("A", "B", "C", "silent")
    ]
    append_table_file(
        data_dir,
        "area_list",
        make_string_table(["area_id", "area_name"], area_rows if row_count else []),
    )
    append_table_file(
        data_dir,
        "area_payloads",
        make_payload_table([make_fetch() for _ in range(row_count // 8)]),
    )
    for feed in FEEDS:
        columns = [*feed.columns, *LATE_COLUMNS.get(feed, [])]
        row_pool = [make_bronze_row(columns) for _ in range(row_count)]
        append_table_file(
            data_dir,
            feed.table,
            make_string_table(columns, [rng.choice(row_pool) for _ in row_pool]),
        )
    actions = ["add", "add", "remove", "ADD", None]
    area_changes = [
        {
            "area_id": rng.choice(AREAS[:4]),
            "changed_at": make_timestamp(HOURS + rng.randint(-4, 2)),
            "action": action,
        }
        for action in rng.choices(actions, k=row_count // 30)
    ]
    append_table_file(
        data_dir,
        "area_list_changes",
        make_string_table(["area_id", "changed_at", "action"], area_changes),
    )
