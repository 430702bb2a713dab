"""Parquet tables with atomic overwrites and upserts by key.

Parquet files are immutable, and rewriting a large table for every batch of changes is too
expensive. Tables therefore use merge-on-read: a base folder plus delta folders, all listed in a
commit log entry. Write cost is proportional to batch size; reads drop rows superseded by a later batch.

Superseded folders are never deleted here, because a reader may still be scanning them.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from shelfcast.operators.balance import (
    prepare_skew_lookup,
    cluster_by,
    null_safe_join_condition,
    split_by_bloom_filter,
)
from shelfcast.schemas import DATE, FLAG, schema
from shelfcast.session import default_setting
from shelfcast.sources.files import Folder, Journal

# Optional flag columns in a batch. DELETED marks a tombstone for the key. NEW guarantees that the key
# has never been in the table, so reads can skip looking for older versions of it.
DELETED, NEW = "is_deleted", "is_new"
MONTH_COLUMN = "stored_month"

# Maximum month partitions a task writes concurrently. Only rows beyond this limit are sorted first, which may spill.
MAX_OPEN_MONTHS = 64

# Maps each partition name (the first day of its month) to its path relative to the table folder.
Parts = dict[str, str]


class StoredTable:
    """A table in ``folder`` that is upserted by ``keys``. Keys need not be unique and may contain nulls.

    ``month_of`` names a date key column used to partition the table by month, so that a delta is only
    joined with, or compacted into, the partitions it affects. Without it the table has a single partition.

    Only one writer at a time is supported. To keep a long-running stream from leaving a folder per batch,
    every ``merge_width`` delta folders at the same compaction level (``age``) are merged into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: StructType,
        keys: Sequence[str],
        merge_width: int = 12,
        month_of: str | None = None,
    ):
        self.spark = spark
        self.columns = columns
        self.keys = list(keys)
        self.merge_width = merge_width
        self.month_of = month_of
        self.change_columns = schema(columns, **{DELETED: FLAG, NEW: FLAG})
        self.folder = Folder(spark, folder).uri
        self._journal = Journal(spark, f"{self.folder}/journal")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredTable":
        """Open an existing table using the schema, keys and partitioning in its commit log."""
        commit = Journal(spark, f"{folder}/journal").latest()
        if commit is None:
            raise FileNotFoundError(f"no table has been written to {folder}")
        return cls(
            spark,
            folder,
            StructType.fromJson(commit["columns"]),
            commit["keys"],
            month_of=commit["month_of"],
        )

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed. Spark replays an interrupted batch on restart."""
        return batch_id is not None and batch_id <= self._state()["batch_id"]

    def read(self, predicate: Column | None = None, deleted: bool = False) -> DataFrame:
        """Read the current rows. If ``deleted`` is set, include tombstones and their flag column.

        ``predicate`` may only reference key columns, and is pushed down to every file.
        """
        snapshot = self._state()
        changed_partitions, unchanged_partitions = self._split_base(snapshot)
        df = self._with_changes(changed_partitions, snapshot["changes"], predicate)
        if unchanged_partitions:
            df = self._flagged(
                self._scan(unchanged_partitions, self.columns, predicate)
            ).unionByName(df)
        df = df.drop(NEW)
        return df if deleted else df.filter(~col(DELETED)).drop(DELETED)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.has_batch(batch_id):
            self._commit(
                self._state(),
                batch_id,
                base=self._write(df, self.columns),
                changes=[],
                touched=[],
            )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows for the keys it contains."""
        if self.has_batch(batch_id):
            return
        snapshot = self._state()
        partitions = self._write(self._flagged(df), self.change_columns)
        deltas = [*snapshot["changes"], {"parts": partitions, "age": 0}]
        while (
            len(deltas) >= self.merge_width
            and deltas[-self.merge_width]["age"] == deltas[-1]["age"]
        ):
            deltas, to_merge = deltas[: -self.merge_width], deltas[-self.merge_width :]
            merged_partitions = self._write(
                self._with_changes({}, to_merge), self.change_columns
            )
            deltas.append({"parts": merged_partitions, "age": to_merge[0]["age"] + 1})
        self._commit(
            snapshot,
            batch_id,
            changes=deltas,
            touched=sorted({*snapshot["touched"], *partitions}),
        )

    def compact(self) -> dict[str, str]:
        """Compact all deltas into the base and return each partition's plain Parquet folder of current rows.

        Tombstones are retained separately so that late-arriving changes can still be detected as stale.
        """
        snapshot = self._state()
        if snapshot["touched"]:
            changed_partitions, unchanged_partitions = self._split_base(snapshot)
            df = self._with_changes(changed_partitions, snapshot["changes"])
            base = unchanged_partitions | self._write(
                self.clustered(df.filter(~col(DELETED))), self.columns
            )
            # Flag tombstones as NEW because the compacted base has no rows for them to supersede.
            tombstones = self._write(
                df.filter(DELETED).withColumn(NEW, lit(True)), self.change_columns
            )
            self._commit(
                snapshot,
                None,
                base=base,
                changes=[{"parts": tombstones, "age": 0}],
                touched=[],
            )
        return {
            partition: f"{self.folder}/{path}"
            for partition, path in self._state()["base"].items()
        }

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows before writing, for evenly sized files and data skipping on the first key."""
        if not self.month_of:
            return cluster_by(df, self.keys[0])
        return (
            self._with_month(df)
            .hint("rebalance", MONTH_COLUMN)
            .sortWithinPartitions(MONTH_COLUMN, self.keys[0])
        )

    def folders_in_use(self) -> list[str]:
        """List the data folders in the current snapshot. Others may be removed once no reader needs them."""
        snapshot = self._state()
        layers = [snapshot["base"], *(delta["parts"] for delta in snapshot["changes"])]
        return [
            f"{self.folder}/{path}"
            for partitions in layers
            for path in partitions.values()
        ]

    @staticmethod
    def _split_base(snapshot: dict) -> tuple[Parts, Parts]:
        """Split the base partitions into those changed since the last compaction and those unchanged."""
        changed = {
            partition: path
            for partition, path in snapshot["base"].items()
            if partition in snapshot["touched"]
        }
        return changed, {
            partition: path
            for partition, path in snapshot["base"].items()
            if partition not in changed
        }

    def _with_changes(
        self, base: Parts, deltas: list[dict], predicate: Column | None = None
    ) -> DataFrame:
        delta_dfs = [
            self._scan(delta["parts"], self.change_columns, predicate)
            for delta in deltas
        ]
        if delta_dfs and not base:
            return self._newest(delta_dfs)
        base_df = self._flagged(self._scan(base, self.columns, predicate))
        if not (delta_dfs and self.month_of):
            return self._newest([base_df, *delta_dfs])
        # Deltas affect most partitions but few rows, so use a Bloom filter to keep unchanged rows out of the join.
        updates_df = reduce(DataFrame.unionByName, delta_dfs).filter(~col(NEW))
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, updates_df, self.keys
        )
        return unchanged_df.unionByName(self._newest([candidates_df, *delta_dfs]))

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        """Drop rows superseded by a later layer. The last layer is never superseded; the first supersedes nothing."""
        if len(layers) == 1:
            return layers[0]
        indexed = [
            layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
        ]
        older_df = reduce(DataFrame.unionByName, indexed[:-1])
        newer_df = reduce(DataFrame.unionByName, indexed[1:])
        updated_keys_df = (
            newer_df.filter(~col(NEW))
            .groupBy(*self.keys)
            .agg(F.max("_layer").alias("_newest"))
        )
        is_superseded = null_safe_join_condition("older", "later", self.keys) & (
            col("_layer") < col("_newest")
        )
        current_df = older_df.alias("older").join(
            prepare_skew_lookup(updated_keys_df, self.keys).alias("later"),
            is_superseded,
            "left_anti",
        )
        return current_df.drop("_layer").unionByName(layers[-1])

    def _state(self) -> dict:
        return self._journal.latest() or {
            "base": {},
            "changes": [],
            "touched": [],
            "batch_id": -1,
        }

    @staticmethod
    def _flagged(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                flag: col(flag).eqNullSafe(True) if flag in df.columns else lit(False)
                for flag in (DELETED, NEW)
            }
        )

    def _scan(
        self, partitions: Parts, columns: StructType, predicate: Column | None
    ) -> DataFrame:
        if not partitions:
            return self.spark.createDataFrame([], columns).limit(0)
        df = self.spark.read.schema(columns).parquet(
            *(f"{self.folder}/{path}" for path in partitions.values())
        )
        return df if predicate is None else df.filter(predicate)

    def _with_month(self, df: DataFrame) -> DataFrame:
        return (
            df
            if MONTH_COLUMN in df.columns
            else df.withColumn(MONTH_COLUMN, trunc(self.month_of, "month"))
        )

    def _write(self, df: DataFrame, columns: StructType) -> Parts:
        path = f"data/{uuid.uuid4().hex}"
        if not self.month_of:
            df.to(columns).write.parquet(f"{self.folder}/{path}")
            return {"all": path}
        df = self._with_month(df).to(schema(columns, **{MONTH_COLUMN: DATE}))
        with default_setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_MONTHS)
        ):
            df.write.partitionBy(MONTH_COLUMN).parquet(f"{self.folder}/{path}")
        partition_dirs = Folder(self.spark, f"{self.folder}/{path}").names(
            f"{MONTH_COLUMN}=*"
        )
        return {
            dir_name.removeprefix(f"{MONTH_COLUMN}="): f"{path}/{dir_name}"
            for dir_name in partition_dirs
        }

    def _commit(self, snapshot: dict, batch_id: int | None, **updates) -> None:
        progress = {} if batch_id is None else {"batch_id": batch_id}
        metadata = {
            "columns": self.columns.jsonValue(),
            "keys": self.keys,
            "month_of": self.month_of,
        }
        self._journal.append(snapshot | updates | progress | metadata)
