"""Definitions of the nine feeds: document section, target bronze table and key columns."""

from dataclasses import dataclass

AREA_COLUMN = "area_cd"
BATCH_TIMESTAMP_COLUMN = "create_at"
BRONZE_PREFIX = "bronze_"


@dataclass(frozen=True)
class Feed:
    """Mapping from a section of the raw documents to its bronze table.

    ``columns`` lists the declared columns in table order, which is also the tie-break order for rows.
    ``key`` identifies a row within an hour. ``nested`` optionally names a nested object
    whose fields are flattened into columns prefixed with its name.
    """

    section: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    nested: str | None = None

    @property
    def table(self) -> str:
        return BRONZE_PREFIX + self.section.lower()

    @property
    def members(self) -> dict[str, str]:
        """Map each declared column populated from a record to its dotted field path."""
        paths = {
            column: column.upper()
            for column in self.columns
            if column not in (AREA_COLUMN, BATCH_TIMESTAMP_COLUMN)
        }
        if self.nested:
            return {
                column: path.replace(f"{self.nested}_", f"{self.nested}.")
                for column, path in paths.items()
            }
        return paths


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Section and column names follow the source system's naming.
CHARGER = Feed(
    section="CHARGER_STTS",
    key=("stat_id",),
    columns=_split_names("""
        stat_id area_cd create_at stat_nm stat_addr stat_x stat_y stat_usetime stat_parkpay
        stat_limityn stat_limitdetail stat_kinddetail charger_details
    """),
)
EVENT = Feed(
    section="EVENT_STTS",
    key=("event_nm", "event_place"),
    columns=_split_names("""
        event_nm event_place area_cd create_at event_period event_x event_y pay_yn thumbnail url
        event_etc_detail
    """),
)
COMMERCE = Feed(
    section="LIVE_CMRCL_STTS",
    key=(AREA_COLUMN,),
    columns=_split_names("""
        area_cd create_at area_cmrcl_lvl area_sh_payment_cnt area_sh_payment_amt_min
        area_sh_payment_amt_max cmrcl_male_rate cmrcl_female_rate cmrcl_10_rate cmrcl_20_rate
        cmrcl_30_rate cmrcl_40_rate cmrcl_50_rate cmrcl_60_rate cmrcl_personal_rate
        cmrcl_corporation_rate cmrcl_time cmrcl_rsb
    """),
)
POPULATION = Feed(
    section="LIVE_PPLTN_STTS",
    key=(AREA_COLUMN,),
    columns=_split_names("""
        area_cd create_at area_nm area_congest_lvl area_congest_msg area_ppltn_min area_ppltn_max
        male_ppltn_rate female_ppltn_rate ppltn_rate_0 ppltn_rate_10 ppltn_rate_20 ppltn_rate_30
        ppltn_rate_40 ppltn_rate_50 ppltn_rate_60 ppltn_rate_70 resnt_ppltn_rate
        non_resnt_ppltn_rate replace_yn ppltn_time fcst_yn fcst_ppltn
    """),
)
PARKING = Feed(
    section="PRK_STTS",
    key=("prk_cd",),
    columns=_split_names("""
        prk_cd area_cd create_at prk_nm prk_type cpcty cur_prk_cnt cur_prk_time cur_prk_yn pay_yn
        rates time_rates add_rates add_time_rates address road_addr lng lat
    """),
)
ROAD = Feed(
    section="ROAD_TRAFFIC_STTS",
    key=(AREA_COLUMN,),
    columns=_split_names("""
        area_cd create_at avg_road_data_road_msg avg_road_data_road_traffic_idx
        avg_road_data_road_traffic_spd avg_road_data_road_traffic_time road_traffic_stts
    """),
    nested="AVG_ROAD_DATA",
)
BIKE = Feed(
    section="SBIKE_STTS",
    key=("sbike_spot_id",),
    columns=_split_names("""
        sbike_spot_id area_cd create_at sbike_spot_nm sbike_shared sbike_parking_cnt
        sbike_rack_cnt sbike_x sbike_y
    """),
)
SUBWAY = Feed(
    section="SUB_STTS",
    key=("sub_stn_nm",),
    columns=_split_names("""
        sub_stn_nm area_cd create_at sub_stn_line sub_stn_raddr sub_stn_jibun sub_stn_x sub_stn_y
        sub_detail sub_faciinfo
    """),
)
WEATHER = Feed(
    section="WEATHER_STTS",
    key=(AREA_COLUMN,),
    columns=_split_names("""
        area_cd create_at weather_time temp sensible_temp max_temp min_temp humidity wind_dirct
        wind_spd precipitation precpt_type pcp_msg sunrise sunset uv_index_lvl uv_index uv_msg
        pm25_index pm25 pm10_index pm10 air_idx air_idx_mvl air_idx_main air_msg fcst24hours
        news_list
    """),
)

FEEDS = (CHARGER, EVENT, COMMERCE, POPULATION, PARKING, ROAD, BIKE, SUBWAY, WEATHER)
FACILITY_FEEDS = (PARKING, BIKE, CHARGER, SUBWAY)

# Columns that store a JSON array as a string.
LIST_COLUMNS = _split_names("""
    charger_details cmrcl_rsb fcst_ppltn road_traffic_stts sub_detail sub_faciinfo fcst24hours news_list
""")

ROAD_SPEED_COLUMN = "avg_road_data_road_traffic_spd"
ROAD_TIME_COLUMN = "avg_road_data_road_traffic_time"
