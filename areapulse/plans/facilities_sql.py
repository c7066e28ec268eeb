"""DuckDB SQL reference queries for the ``facilities`` reports."""

from areapulse.feeds import BIKE, CHARGER, EVENT, FACILITY_FEEDS, PARKING, SUBWAY
from areapulse.plans.sql_fragments import (
    dated,
    entries,
    hourly_rows,
    known,
    member,
    number,
    row_order,
    stamp,
    union_all,
)

LATEST_ROW_PER_LOT = f"""
    SELECT prk_cd, area_cd, create_at, prk_nm, cpcty, cur_prk_cnt, cur_prk_yn,
           date_diff('second', {stamp()}, max({stamp()}) OVER ()) AS age_seconds
    FROM {dated(PARKING)} WHERE prk_cd IS NOT NULL AND area_cd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prk_cd ORDER BY create_at DESC, {row_order(PARKING.columns)}) = 1"""

_FEES = "pay_yn, rates, time_rates, add_rates, add_time_rates"

PARKING_FEE_VERSIONS = f"""
    WITH flagged AS (
        SELECT *, [{_FEES}] IS DISTINCT FROM lag([{_FEES}]) OVER (PARTITION BY prk_cd ORDER BY create_at) AS changed
        FROM {hourly_rows(PARKING)}),
    numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY prk_cd ORDER BY create_at)::INT AS version FROM flagged)
    SELECT prk_cd, version, {_FEES}, min(create_at) AS valid_from,
           lead(min(create_at)) OVER (PARTITION BY prk_cd ORDER BY version) AS valid_to, count(*) AS snapshots
    FROM numbered GROUP BY prk_cd, version, {_FEES}"""

PARKING_OCCUPANCY = f"""
    SELECT area_cd, snap_hour, count(*) AS lots, count(*) FILTER (live) AS live_lots,
           count(*) FILTER (live AND parked >= capacity) AS full_lots,
           sum(capacity) FILTER (live) AS spaces, sum(parked) FILTER (live) AS cars, cars / spaces AS occupancy
    FROM (SELECT *, {number("cpcty")} AS capacity, {number("cur_prk_cnt")} AS parked,
                 cur_prk_yn = 'Y' AND capacity > 0 AND parked >= 0 AS live
          FROM {hourly_rows(PARKING)})
    GROUP BY area_cd, snap_hour"""

BIKE_DOCK_FLOWS = f"""
    WITH counts AS (
        SELECT sbike_spot_id, snap_hour, {number("sbike_parking_cnt")} AS bikes FROM {hourly_rows(BIKE)} WHERE bikes >= 0)
    SELECT later.sbike_spot_id, later.snap_hour::DATE AS snap_date, count(*) AS readings,
           count(*) FILTER (later.bikes = 0) AS empty_hours,
           coalesce(sum(later.bikes - earlier.bikes) FILTER (later.bikes > earlier.bikes), 0) AS gained,
           coalesce(sum(earlier.bikes - later.bikes) FILTER (later.bikes < earlier.bikes), 0) AS lost
    FROM counts later LEFT JOIN counts earlier
      ON earlier.sbike_spot_id = later.sbike_spot_id AND earlier.snap_hour = later.snap_hour - INTERVAL 1 HOUR
    GROUP BY ALL"""

CHARGER_AVAILABILITY = f"""
    SELECT area_cd, snap_hour, {member("CHARGER_TYPE")} AS charger_type, count(*) AS connectors,
           count(*) FILTER ({member("CHARGER_STAT")} = '사용가능') AS free,
           count(*) FILTER ({member("CHARGER_STAT")} = '충전중') AS charging,
           charging / nullif(free + charging, 0) AS utilisation
    FROM {entries(hourly_rows(CHARGER), "charger_details")} GROUP BY 1, 2, 3"""

SUBWAY_LIFT_OUTAGES = f"""
    WITH lift_hours AS (
        SELECT sub_stn_nm, {member("ELVTR_NM")} AS lift, snap_hour,
               count(*) FILTER ({member("USE_YN")} = 'N') > 0 AS down
        FROM {entries(dated(SUBWAY), "sub_faciinfo")} WHERE {known("sub_stn_nm")} AND lift IS NOT NULL GROUP BY ALL),
    outages AS (
        SELECT sub_stn_nm, lift, count(*) AS hours
        FROM (SELECT *,
                     snap_hour - to_hours(row_number() OVER (PARTITION BY sub_stn_nm, lift ORDER BY snap_hour)) AS run
              FROM lift_hours WHERE down)
        GROUP BY sub_stn_nm, lift, run)
    SELECT sub_stn_nm, lift, hours_seen, coalesce(sum(hours), 0)::BIGINT AS hours_out, count(hours) AS outages,
           coalesce(max(hours), 0) AS longest_outage
    FROM (SELECT sub_stn_nm, lift, count(*) AS hours_seen FROM lift_hours GROUP BY ALL)
    LEFT JOIN outages USING (sub_stn_nm, lift) GROUP BY ALL"""

_KEYS = union_all(
    f"""SELECT '{feed.table}' AS table_name, snap_hour::DATE AS snap_date, [{", ".join(feed.key)}] AS key
        FROM {dated(feed)} WHERE {feed.key[0]} IS NOT NULL"""
    for feed in (EVENT, *FACILITY_FEEDS)
)

EXACT_DISTINCT_KEYS = f"""
    SELECT table_name, snap_date, count(*) AS row_count, count(DISTINCT key) AS distinct_keys
    FROM {_KEYS} GROUP BY table_name, ROLLUP (snap_date)"""

SUBWAY_WAITS = f"""
    WITH arrivals AS (
        SELECT sub_stn_nm, sub_stn_line, {member("SUB_DIR")} AS direction, snap_hour,
               {number(member("SUB_ARV_SEC"))} AS seconds
        FROM {entries(dated(SUBWAY), "sub_detail")} WHERE {known("sub_stn_nm")} AND seconds >= 0
        QUALIFY create_at = min(create_at) OVER (PARTITION BY sub_stn_nm, sub_stn_line, direction, snap_hour)),
    hours AS (SELECT * EXCLUDE (seconds), list_sort(list(DISTINCT seconds)) AS times FROM arrivals GROUP BY ALL)
    SELECT sub_stn_nm, sub_stn_line, direction, count(*) AS hours, avg(times[1]) AS mean_wait,
           list_sort(list(times[1]))[ceil(0.9 * count(*))::INT] AS p90_wait, avg(times[2] - times[1]) AS mean_gap
    FROM hours GROUP BY ALL"""
