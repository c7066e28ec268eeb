"""Publish warehouse tables as views that any Spark session sharing the catalog can query by name.

Each table version gets a view over its Parquet directories in the ``<database>_states`` database.
A public view named after the table selects from that versioned view. Switching versions therefore
takes a single ``ALTER VIEW`` and readers always see a complete table, whereas replacing the view
would drop it first.
"""

import hashlib
import re

from pyspark.sql import SparkSession

from areapulse.functions.values import quoted
from areapulse.session import map_in_parallel
from areapulse.sources.tables import Snapshot

_DIGEST_LENGTH = 16


def publish_views(snapshot: Snapshot, database: str) -> None:
    """Publish each table and its descriptions as the view ``<database>.<table>``, skipping up-to-date views."""
    spark = snapshot.spark
    versions_db = quoted(f"{database}_states")
    for db_name in (quoted(database), versions_db):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {db_name} LOCATION {_sql_literal(f'{snapshot.root}/catalog')}"
        )
    public_views = _list_views(spark, quoted(database))
    versioned_views = _list_views(spark, versions_db)

    def publish_table(name: str) -> None:
        definition = _definition(snapshot, name)
        description = _sql_literal(snapshot.table(name).description)
        versioned_view = f"{name}_{hashlib.sha256((definition + description).encode()).hexdigest()[:_DIGEST_LENGTH]}"
        stale_views = [
            view
            for view in versioned_views
            if view[: -_DIGEST_LENGTH - 1] == name and view != versioned_view
        ]
        public_view = f"{quoted(database)}.{quoted(name)}"
        query = f"SELECT * FROM {versions_db}.{quoted(versioned_view)}"
        if versioned_view not in versioned_views:
            spark.sql(
                f"CREATE VIEW {versions_db}.{quoted(versioned_view)} {definition}"
            )
        if name not in public_views:
            spark.sql(f"CREATE VIEW {public_view} COMMENT {description} AS {query}")
        elif stale_views or versioned_view not in versioned_views:
            spark.sql(f"ALTER VIEW {public_view} AS {query}")
            spark.sql(
                f"ALTER VIEW {public_view} SET TBLPROPERTIES ('comment' = {description})"
            )
        for stale_view in stale_views:
            spark.sql(f"DROP VIEW {versions_db}.{quoted(stale_view)}")

    map_in_parallel(spark, publish_table, snapshot.tables)


def _list_views(spark: SparkSession, database: str) -> set[str]:
    return {
        view.viewName
        for view in spark.sql(f"SHOW VIEWS IN {database}").collect()
        if not view.isTemporary
    }


def _definition(snapshot: Snapshot, name: str) -> str:
    """Build the column list and query for the table's ``CREATE VIEW`` statement."""
    table = snapshot.table(name)

    def build_select(present_columns: tuple[str, ...]) -> str:
        null_casts = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()}) AS "
            for field in table.schema
        }
        return "SELECT " + ", ".join(
            ("" if column in present_columns else null_cast) + quoted(column)
            for column, null_cast in null_casts.items()
        )

    queries = []
    for present_columns, locations in table.by_columns(table.places).items():
        sources = [
            f"{quoted(_escape_glob(path))} WITH (mergeSchema = true)"
            for path in locations
            if path in table.adopted
        ]
        if managed_dirs := sorted(set(locations) - set(table.adopted)):
            sources.append(
                quoted(
                    f"{_escape_glob(snapshot.root)}/{name}/{{{','.join(managed_dirs)}}}"
                )
            )
        queries += [
            f"{build_select(present_columns)} FROM parquet.{source}"
            for source in sources
        ]
    columns = (
        f"{quoted(field.name)} COMMENT {_sql_literal(field.metadata.get('comment', ''))}"
        for field in table.schema
    )
    return f"({', '.join(columns)}) AS {' UNION ALL '.join(queries) or f'{build_select(())} WHERE false'}"


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
