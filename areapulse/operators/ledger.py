"""Load ledger that ensures each document is loaded into each table exactly once.

``loaded_batches`` records which ``tables`` have loaded a version of a batch, identified by a fingerprint
of its fetch IDs and, if it has its own directory, by its file ``listing``. ``loaded_documents`` is
queried to find new documents only for batches that have since changed. Both are committed in the same
warehouse transaction as the data, so an interrupted load cannot leave them out of sync.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.feeds import BATCH_TIMESTAMP_COLUMN
from areapulse.operators.layout import broadcast_if_small, repartition_scan
from areapulse.session import map_in_parallel
from areapulse.sources.scratch import checkpoint
from areapulse.sources.tables import Transaction

LOADED_BATCHES = "loaded_batches"
LOADED_DOCUMENTS = "loaded_documents"

# Maximum number of batch IDs in an IN filter, which lets a scan skip the files or row groups of other batches.
_MOST_BATCHES_IN_FILTER = 1000


def is_pending(table: Column | str) -> Column:
    """Check whether a row of ``IncrementalLoad.documents`` still needs to be loaded into ``table``."""
    return F.array_contains("tables", table)


def loaded_tables_by_key(ledger_df: DataFrame, *key: str) -> DataFrame:
    """Aggregate the distinct tables in the ledger entries for each key into ``had``."""
    return ledger_df.groupBy(*key).agg(
        F.array_distinct(F.flatten(F.collect_set("tables"))).alias("had")
    )


class Batches:
    """A set of batches, one row each, used to filter or enrich a larger table by ``batch_id``."""

    def __init__(self, df: DataFrame):
        self.rows = checkpoint(df)
        self._ids = [
            row.batch_id for row in self.rows.take(_MOST_BATCHES_IN_FILTER + 1)
        ]

    def __bool__(self) -> bool:
        return bool(self._ids)

    def pick(self, df: DataFrame) -> DataFrame:
        if len(self._ids) <= _MOST_BATCHES_IN_FILTER:
            return df.filter(F.col("batch_id").isin(self._ids))
        return df.join(
            broadcast_if_small(self.rows.select("batch_id")), "batch_id", "left_semi"
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to these batches on ``batch_id``, adding the batch columns."""
        is_small = len(self._ids) <= _MOST_BATCHES_IN_FILTER
        return df.join(
            F.broadcast(self.rows) if is_small else broadcast_if_small(self.rows),
            "batch_id",
        )


class IncrementalLoad:
    """Load the landed documents still pending for any of ``tables`` within a warehouse transaction.

    If ``listings_df`` provides the batch directory listings, no rows of unchanged batches are read.
    """

    def __init__(
        self,
        transaction: Transaction,
        payloads_df: DataFrame,
        tables: Sequence[str],
        listings: DataFrame | None = None,
    ):
        self._change = transaction
        self._payloads = payloads_df
        self._tables = tables
        self._ledger = (
            transaction.read(LOADED_BATCHES)
            if LOADED_BATCHES in transaction.tables
            else None
        )
        self._examined = checkpoint(self._examine(listings))
        self._due = Batches(
            self._lacking(self._examined, "fingerprint").select(
                "batch_id", BATCH_TIMESTAMP_COLUMN, "tables"
            )
        )

    @property
    def is_needed(self) -> bool:
        """Whether there is a batch to load or a table to create."""
        return bool(self._due) or any(
            table not in self._change.tables for table in self._tables
        )

    def documents(self) -> DataFrame:
        """Return the pending documents, each with its batch timestamp and the ``tables`` that still need it."""
        documents_df = self._due.pick(
            self._payloads.select("fetch_id", "batch_id", "area_id", "body")
        )
        documents_df = self._due.attach(repartition_scan(documents_df, "fetch_id"))
        if self._ledger is None or not (
            known_batches := Batches(
                self._due.rows.join(self._ledger, "batch_id", "left_semi")
            )
        ):
            return documents_df
        loaded_df = loaded_tables_by_key(
            known_batches.pick(self._change.read(LOADED_DOCUMENTS)),
            "batch_id",
            "fetch_id",
        )
        return _exclude_loaded_tables(
            documents_df.join(
                broadcast_if_small(loaded_df), ["batch_id", "fetch_id"], "left"
            )
        )

    def append(
        self, documents_df: DataFrame, dfs_by_table: Mapping[str, DataFrame]
    ) -> None:
        """Append the rows derived from ``documents_df`` to all tables in parallel and record the documents in the ledger."""
        transaction = self._change
        entries_df = documents_df.select(
            "batch_id", "fetch_id", BATCH_TIMESTAMP_COLUMN, "tables"
        ).hint("rebalance")
        batches_df = (
            self._examined
            if self._ledger is None
            else self._ledger.unionByName(self._examined).distinct()
        )
        writes = [
            partial(transaction.append, name, df)
            for name, df in {**dfs_by_table, LOADED_DOCUMENTS: entries_df}.items()
        ]
        writes.append(
            partial(transaction.replace, LOADED_BATCHES, batches_df.hint("rebalance"))
        )
        map_in_parallel(transaction.spark, lambda write: write(), writes)

    def _examine(self, listings: DataFrame | None) -> DataFrame:
        """Build ledger entries for the batches that may have changed.

        A batch's timestamp is the time of its last fetch, even if that fetch failed. The timestamp
        is preserved if more documents arrive after the batch is first loaded.
        """
        tables = F.lit(list(self._tables))
        agg_exprs = F.max("fetched_at").alias(BATCH_TIMESTAMP_COLUMN), F.bit_xor(
            F.xxhash64("fetch_id")
        ).alias("fingerprint")
        if listings is None:
            batches_df = self._payloads.groupBy("batch_id").agg(
                *agg_exprs, F.lit(None).cast("long").alias("listing")
            )
        else:
            changed_batches = Batches(
                self._lacking(listings.withColumn("tables", tables), "listing")
            )
            batches_df = changed_batches.attach(
                changed_batches.pick(self._payloads).groupBy("batch_id").agg(*agg_exprs)
            )
        if self._ledger is not None:
            timestamps_df = self._ledger.groupBy("batch_id").agg(
                F.min(BATCH_TIMESTAMP_COLUMN).alias("given")
            )
            batches_df = batches_df.join(timestamps_df, "batch_id", "left").withColumn(
                BATCH_TIMESTAMP_COLUMN, F.coalesce("given", BATCH_TIMESTAMP_COLUMN)
            )
        return batches_df.select(
            "batch_id",
            BATCH_TIMESTAMP_COLUMN,
            "fingerprint",
            "listing",
            tables.alias("tables"),
        )

    def _lacking(self, batches_df: DataFrame, version_column: str) -> DataFrame:
        """Return pending batches, narrowing ``tables`` to those that have not loaded the version in ``version_column``."""
        if self._ledger is None:
            return batches_df
        return _exclude_loaded_tables(
            batches_df.join(
                loaded_tables_by_key(self._ledger, "batch_id", version_column),
                ["batch_id", version_column],
                "left",
            )
        )


def _exclude_loaded_tables(df: DataFrame) -> DataFrame:
    pending_tables = F.coalesce(F.array_except("tables", "had"), "tables")
    return (
        df.withColumn("tables", pending_tables).drop("had").filter(F.size("tables") > 0)
    )
