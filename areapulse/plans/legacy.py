"""Import bronze history from a legacy loader that stored nulls and lists as Python repr strings."""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from areapulse.feeds import AREA_COLUMN, LIST_COLUMNS, BATCH_TIMESTAMP_COLUMN, Feed
from areapulse.functions import printed_lists
from areapulse.functions.values import quoted
from areapulse.operators.layout import repartition_scan, union_by_name
from areapulse.session import map_in_parallel
from areapulse.sources.inputs import create_bronze
from areapulse.sources.scratch import checkpoint, staged
from areapulse.sources.tables import Transaction
from areapulse.sources.warehouse import Warehouse

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(printed_lists)

IMPORT_REPORT = "import_report"
UNREADABLE_LISTS = "unreadable_lists"

# Sentinel strings the legacy loader wrote for missing values.
NULL_STRINGS = ("None", "nan")

_PARSED_LIST_TYPE = pa.struct(
    [("json", pa.string()), ("entries", pa.int64()), ("entry_bytes", pa.int64())]
)


def import_legacy(
    warehouse: Warehouse, export: Mapping[Feed, DataFrame], export_name: str
) -> DataFrame:
    """Append all exported rows, converting null sentinels to nulls and lists to JSON, and return per-column statistics.

    Batch timestamps are preserved. Unparseable list values are also preserved, and are recorded in
    ``unreadable_lists``. Rows are committed atomically with ``import_report``, and tables already
    recorded there under ``export_name`` are skipped, so reruns and restarts are idempotent.
    """
    is_current_export = F.col("export_name") == export_name
    with warehouse.change() as change:
        imported_tables = []
        if IMPORT_REPORT in change.tables:
            imported_tables = (
                change.read(IMPORT_REPORT)
                .where(is_current_export)
                .agg(F.collect_set("table_name"))
                .first()[0]
            )
        pending_feeds = [feed for feed in export if feed.table not in imported_tables]
        results = map_in_parallel(
            change.spark, partial(_import_table, change, export), pending_feeds
        ).values()
        for name, dfs in zip(
            (IMPORT_REPORT, UNREADABLE_LISTS), zip(*results, strict=True), strict=False
        ):
            change.append(
                name,
                union_by_name(dfs)
                .withColumn("export_name", F.lit(export_name))
                .hint("rebalance"),
            )
    return change.read(IMPORT_REPORT).where(is_current_export).drop("export_name")


def _import_table(
    change: Transaction, export: Mapping[Feed, DataFrame], feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Append one table, parsing its lists only once. Return its per-column counts and unparseable list values."""
    columns = export[feed].columns
    table_name = F.lit(feed.table).alias("table_name")
    with _stage_parsed_lists(export[feed]) as parsed_df:
        create_bronze(change, feed)
        change.append(
            feed.table,
            parsed_df.select(*(_imported_value(name).alias(name) for name in columns)),
        )

        report = parsed_df.agg(
            F.array(*map(_column_counts, columns)).alias("columns")
        ).select(table_name, F.inline("columns"))
        unparsed_values = [
            F.when(_is_unreadable(name), F.col(quoted(name)))
            for name in columns
            if name in LIST_COLUMNS
        ]
        unparsed_values = F.map_from_arrays(
            F.lit([name for name in columns if name in LIST_COLUMNS]),
            F.array(*unparsed_values),
        )
        parse_failures = F.explode(unparsed_values.cast("map<string, string>")).alias(
            "column_name", "content"
        )
        return checkpoint(report), checkpoint(
            parsed_df.select(
                table_name, AREA_COLUMN, BATCH_TIMESTAMP_COLUMN, parse_failures
            ).dropna(subset="content")
        )


def _stage_parsed_lists(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Parse any list columns and stage the result. Raw values that were converted to JSON become empty strings."""
    list_columns = [name for name in df.columns if name in LIST_COLUMNS]
    if not list_columns:
        return nullcontext(df)
    df = repartition_scan(df).withColumns(
        {_parsed_column_name(name): _parse_list(F.col(name)) for name in list_columns}
    )
    unparsed_values = {
        name: F.when(_parsed_list_field(name, "json").isNull(), F.col(name)).otherwise(
            ""
        )
        for name in list_columns
    }
    return staged(df.withColumns(unparsed_values))


def _parse_list(column: Column) -> Column:
    to_json = printed_lists.to_json
    list_type = _PARSED_LIST_TYPE

    @F.arrow_udf(from_arrow_type(list_type))
    def parse_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(to_json, values.to_pylist()), list_type)

    return parse_batch(column)


def _parsed_column_name(name: str) -> str:
    return f"{name}.read"


def _parsed_list_field(name: str, field: str) -> Column:
    """Return a field of a list column's parse result, or null for non-list columns."""
    return (
        F.col(quoted(_parsed_column_name(name)))[field]
        if name in LIST_COLUMNS
        else F.lit(None)
    )


def _is_null_string(name: str) -> Column:
    return F.col(quoted(name)).isin(*NULL_STRINGS) & F.lit(
        name != BATCH_TIMESTAMP_COLUMN
    )


def _is_unreadable(name: str) -> Column:
    return (
        F.lit(name in LIST_COLUMNS)
        & ~_is_null_string(name)
        & _parsed_list_field(name, "json").isNull()
    )


def _imported_value(name: str) -> Column:
    return F.when(
        ~_is_null_string(name),
        F.coalesce(_parsed_list_field(name, "json"), quoted(name)),
    )


def _column_counts(name: str) -> Column:
    sums = (
        F.coalesce(F.sum(_parsed_list_field(name, field).cast("long")), F.lit(0)).alias(
            field
        )
        for field in _PARSED_LIST_TYPE.names[1:]
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(_imported_value(name)).alias("filled"),
        F.count_if(_is_null_string(name)).alias("nulled"),
        F.count(_parsed_list_field(name, "json")).alias("converted"),
        F.count_if(_is_unreadable(name)).alias("unreadable"),
        *sums,
    )
