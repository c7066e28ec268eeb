"""DuckDB SQL equivalents of the reports in ``areas``."""

from areapulse.feeds import (
    COMMERCE,
    FACILITY_FEEDS,
    POPULATION,
    ROAD,
    ROAD_SPEED_COLUMN,
    WEATHER,
)
from areapulse.plans.areas import SEGMENTS
from areapulse.plans.sql_fragments import (
    CONGESTION_RANK,
    dated,
    entries,
    hourly_rows,
    known,
    member,
    number,
    union_all,
)

AREA_HOUR_SNAPSHOT = f"""
    SELECT area_cd, snap_hour, area_name, {CONGESTION_RANK} AS congest_rank, {number("area_ppltn_max")} AS people,
           {number(ROAD_SPEED_COLUMN)} AS road_speed, {number("w.temp")} AS temperature,
           {number("area_sh_payment_cnt")} AS payments,
           list_count([p.create_at, r.create_at, w.create_at, c.create_at])::INT AS feeds
    FROM {hourly_rows(POPULATION)} p
    FULL JOIN {hourly_rows(ROAD)} r USING (area_cd, snap_hour)
    FULL JOIN {hourly_rows(WEATHER)} w USING (area_cd, snap_hour)
    FULL JOIN {hourly_rows(COMMERCE)} c USING (area_cd, snap_hour)
    LEFT JOIN area_list ON area_id = area_cd"""

COMMERCE_BY_INDUSTRY = f"""
    SELECT *, payments / nullif(sum(payments) OVER (PARTITION BY area_cd, snap_date), 0) AS share
    FROM (SELECT area_cd, snap_hour::DATE AS snap_date,
                 {member("RSB_LRG_CTGR")} AS sector, {member("RSB_MID_CTGR")} AS industry,
                 sum({number(member("RSB_PAYMENT_CNT"))}) AS payments,
                 sum({number(member("RSB_AMT_MIN"))}) AS amount_min, sum({number(member("RSB_AMT_MAX"))}) AS amount_max
          FROM {entries(hourly_rows(COMMERCE), "cmrcl_rsb")} WHERE {number(member("RSB_PAYMENT_CNT"))} >= 0 GROUP BY ALL)"""

_CURRENT_FACILITIES = union_all(
    f"""SELECT area_cd AS area_id, CASE WHEN {known(feed.key[0])} THEN {feed.key[0]} END AS {feed.key[0]}
        FROM {dated(feed)} QUALIFY create_at = max(create_at) OVER (PARTITION BY area_cd)"""
    for feed in FACILITY_FEEDS
)

FACILITY_COUNTS = f"""
    SELECT area_id, area_name, count(DISTINCT prk_cd) AS lots, count(DISTINCT sbike_spot_id) AS docks,
           count(DISTINCT stat_id) AS chargers, count(DISTINCT sub_stn_nm) AS stations
    FROM area_list LEFT JOIN {_CURRENT_FACILITIES} USING (area_id) GROUP BY ALL"""

_REPORTED_FACILITIES = union_all(
    f"SELECT DISTINCT '{feed.table}' AS kind, {feed.key[0]} AS facility, area_cd FROM {feed.table}"
    for feed in FACILITY_FEEDS
)

OVERLAP_GROUPS = f"""
    WITH RECURSIVE reports AS (FROM {_REPORTED_FACILITIES} WHERE area_cd IS NOT NULL),
    neighbours AS (
        SELECT DISTINCT one.area_cd AS via, other.area_cd AS neighbour
        FROM reports one JOIN reports other USING (kind, facility) WHERE {known("facility")}),
    reached AS (
        SELECT DISTINCT area_cd, area_cd AS via FROM reports
        UNION
        SELECT area_cd, neighbour FROM reached JOIN neighbours USING (via))
    SELECT area_cd, min(via) AS group_cd, count(*) AS group_size FROM reached GROUP BY ALL"""

_SEGMENT_RATES = union_all(
    f"""SELECT area_cd, '{name}' AS segment, people, payments, {" + ".join(map(number, visitor_columns))} AS visitors,
               {number(payer_column)} AS payers
        FROM pairs WHERE {" AND ".join(f"{number(column)} BETWEEN 0 AND 100" for column in (payer_column, *visitor_columns))}"""
    for name, (payer_column, visitor_columns) in SEGMENTS.items()
)

VISITOR_PAYER_MIX = f"""
    WITH pairs AS MATERIALIZED (
        SELECT *, {number("area_ppltn_max")} AS people, {number("area_sh_payment_cnt")} AS payments
        FROM {hourly_rows(POPULATION)} JOIN {hourly_rows(COMMERCE)} USING (area_cd, snap_hour) WHERE people > 0 AND payments > 0)
    SELECT area_cd, segment, count(*) AS hours, sum(visitors * people) / sum(people) AS visitor_percent,
           sum(payers * payments) / sum(payments) AS payer_percent,
           payer_percent / nullif(visitor_percent, 0) AS affinity
    FROM {_SEGMENT_RATES} GROUP BY area_cd, segment"""
