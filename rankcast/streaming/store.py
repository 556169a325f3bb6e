"""Parquet state tables that a stream updates atomically, one numbered batch at a time.

Each batch writes only its inserted and updated rows to a new folder per table, then writes a single
commit marker. Uncommitted folders are never read, so a crash cannot expose a partial batch, and a
batch that Spark replays is detected by its marker. Nothing is overwritten.

Every 8th batch compacts the previous 7 into its own folder, every 64th the previous 63, and so on.
Reads therefore open few folders, and a row is rewritten only a logarithmic number of times.
Superseded folders written by the running job are deleted at the next compaction, which gives
readers eight batches to finish with them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rankcast.operators.joins import join_null_safe
from rankcast.operators.ordered import last_n_per_group
from rankcast.session import run_concurrently
from rankcast.sources.files import ManagedFolder
from rankcast.sources.ledger import CommitLog
from rankcast.sources.tables import create_local_df

COMPACTION_FAN_IN = 8
# A lookup scans at most this many key ranges, at the granularity of one Parquet page.
MAX_LOOKUP_RANGES = 32
PARQUET_PAGE_ROWS = 1_000


@dataclass(frozen=True)
class TableSpec:
    """A state table definition. Rows are upserted by ``key``, or appended if there is no key.

    Files are sorted by ``looked_up_by``, so that lookups skip the pages outside their key ranges.
    """

    name: str
    schema: str
    key: Sequence[str]
    looked_up_by: Sequence[str]


class StateStore:
    """The state tables in ``folder`` as of the last committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._batches = CommitLog(spark, folder)
        self._written: dict[str, list[ManagedFolder]] = {}
        self._superseded: list[ManagedFolder] = []

    @property
    def n_batches(self) -> int:
        return len(self._batches.names)

    def read(self, table: TableSpec) -> DataFrame:
        """Return the current rows of ``table``."""
        return self._current(table, self._versions(table))

    def lookup(self, table: TableSpec, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` in a null-safe join on all of its columns.

        The join keys must include ``looked_up_by`` and be the same in all versions of a row.
        """
        if not self.n_batches:
            return self.read(table)
        pruned_df = self._versions(table).filter(
            _build_key_range_filter(keys_df.select(*table.looked_up_by))
        )
        matched_df = join_null_safe(
            pruned_df, keys_df.distinct(), keys_df.columns, "semi"
        )
        return self._current(table, matched_df)

    def commit(self, changes: Mapping[TableSpec, DataFrame]) -> None:
        """Commit the next batch, given the inserted and updated rows of every table."""
        batch_id = self.n_batches
        to_compact = self._folders(
            since=batch_id + 1 - _count_compacted_batches(batch_id + 1)
        )

        def write_table(table: TableSpec, name: str) -> ManagedFolder:
            existing_df = self._versions(table, to_compact)
            df = changes[table].withColumn("_batch", F.lit(batch_id))
            df = existing_df.union(df.select(*existing_df.columns))
            if to_compact:
                df = _get_latest_records(table, df).repartitionByRange(
                    *table.looked_up_by, *table.key
                )
            folder = ManagedFolder(self._spark, self._path(table, name))
            writer = df.sortWithinPartitions(*table.looked_up_by).write
            writer.option("parquet.page.row.count.limit", PARQUET_PAGE_ROWS).parquet(
                str(folder), "append"
            )
            return folder

        with self._batches.attempt(batch_id) as name:
            written = run_concurrently(
                self._spark, lambda table: write_table(table, name), changes
            )
        self._written[name] = written
        if to_compact:
            for folder in self._superseded:
                folder.remove()
            self._superseded = [
                stale for name in to_compact for stale in self._written.pop(name, [])
            ]

    def _path(self, table: TableSpec, name: str) -> str:
        return f"{self._folder}/{table.name}/{name}"

    def _folders(self, since: int = 0) -> list[str]:
        """Return the minimal list of folders covering batch ``since`` and all later batches."""
        folders, end = [], self.n_batches
        while end > since:
            folders.append(self._batches.names[end - 1])
            end -= _count_compacted_batches(end)
        return folders

    def _versions(
        self, table: TableSpec, folders: Sequence[str] | None = None
    ) -> DataFrame:
        schema = f"{table.schema}, _batch bigint"
        folders = self._folders() if folders is None else folders
        if not folders:
            return create_local_df(self._spark, [], schema)
        paths = (self._path(table, folder) for folder in folders)
        return self._spark.read.schema(schema).parquet(*paths)

    def _current(self, table: TableSpec, versions_df: DataFrame) -> DataFrame:
        df = (
            _get_latest_records(table, versions_df)
            if len(self._folders()) > 1
            else versions_df
        )
        return df.drop("_batch")


def _build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate for Parquet pushdown that matches a superset of ``keys_df``."""

    def build_predicate(col_name: str, bounds: Row) -> Column:
        lower, upper, has_null = bounds
        in_range = (
            F.lit(False) if lower is None else F.col(col_name).between(lower, upper)
        )
        return in_range | F.col(col_name).isNull() if has_null else in_range

    key_cols = keys_df.columns
    bounds = (
        F.struct(F.min(name), F.max(name), F.bool_or(F.isnull(name)))
        for name in key_cols
    )
    partitioned_df = keys_df.distinct().repartitionByRange(MAX_LOOKUP_RANGES, *key_cols)
    predicate = F.lit(False)
    for _, *partition_bounds in (
        partitioned_df.groupBy(F.spark_partition_id()).agg(*bounds).collect()
    ):
        predicate |= reduce(and_, map(build_predicate, key_cols, partition_bounds))
    return predicate


def _get_latest_records(table: TableSpec, versions_df: DataFrame) -> DataFrame:
    if not table.key:
        return versions_df
    return last_n_per_group(versions_df, table.key, ["_batch"], 1, "_age").drop("_age")


def _count_compacted_batches(batch_count: int) -> int:
    """Return the number of batches stored in the folder of batch ``batch_count`` (1-based)."""
    span = 1
    while batch_count % (span * COMPACTION_FAN_IN) == 0:
        span *= COMPACTION_FAN_IN
    return span
