"""DuckDB SQL equivalents of the final output of the ``first_rows`` streams."""

from areapulse.feeds import BIKE, PARKING
from areapulse.plans.sql_fragments import first_per_hour, hour, stamp

CLOSED_BIKE_HOURS = f"""
    FROM {first_per_hour(BIKE)} WHERE {hour()} + INTERVAL 3 HOUR <= (SELECT max({stamp()}) FROM {BIKE.table})"""

UPSERTED_PARKING_ROWS = f"FROM {first_per_hour(PARKING)}"
