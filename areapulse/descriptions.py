"""Descriptions of bronze tables and of bronze and silver columns, used by ``describe`` and the catalog."""

from areapulse import feeds

TABLE_DESCRIPTIONS = {
    feeds.CHARGER: "Vehicle charging stations and their connectors, as each area reported them hour by hour",
    feeds.EVENT: "Public events, as each area listed them hour by hour",
    feeds.COMMERCE: "Card payments per area and hour, in total and by kind of payer and industry",
    feeds.POPULATION: "Head count and crowding per area and hour, with the source's forecast",
    feeds.PARKING: "Parking lots with their spaces, cars and fees, hour by hour",
    feeds.ROAD: "Road speed per area and hour, as a mean and link by link",
    feeds.BIKE: "Shared-bike docks with their bikes and racks, hour by hour",
    feeds.SUBWAY: "Subway stations with their next trains and lifts, hour by hour",
    feeds.WEATHER: "Weather and air quality per area and hour, with forecast and warnings",
}

COLUMN_DESCRIPTIONS = {
    "area_cd": "Code of the reporting area",
    "create_at": "Stamp of the batch that brought the row: the time of its last fetch",
    **dict.fromkeys(["stat_id", "charger_id"], "Id of the charging station"),
    **dict.fromkeys(
        ["stat_usetime", "use_time"], "Opening hours of the charging station, free text"
    ),
    **dict.fromkeys(
        [feeds.ROAD_SPEED_COLUMN, "road_speed", "road_traffic_spd"],
        "Mean road speed of the area in km/h",
    ),
    **dict.fromkeys(
        [feeds.ROAD_TIME_COLUMN, "traffic_time", "road_traffic_time"],
        "When the road speed was measured",
    ),
    "event_nm": "Name of the event",
    "event_period": "First and last day of the event, or free text",
    "event_place": "Where the event takes place",
    "event_count": "Name of an event in the area; count the rows to get the number of events",
    "area_congest_lvl": "Crowding level: the source's label or, if a number, 1 (quiet) to 4 (packed)",
    "area_ppltn_min": "Lower end of the head count",
    "area_ppltn_max": "Upper end of the head count",
    "country_code": "ISO 3166-2 code of the region",
    "temp": "Temperature in degrees Celsius",
    "wind_spd": "Wind speed in m/s",
    "prk_cd": "Code of the parking lot",
    "sbike_spot_id": "Id of the bike dock",
    "sub_stn_nm": "Name of the subway station",
    "charger_at": "Stamp of the batch that the station comes from",
    "event_at": "Stamp of the batch that the event comes from",
    "population_at": "Stamp of the batch that the head count comes from",
    "road_at": "Stamp of the batch that the road speed comes from",
    "weather_at": "Stamp of the batch that the weather comes from",
}
