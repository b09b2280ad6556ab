"""Merge-on-read Parquet tables, stored by name under one root folder.

Spark cannot overwrite a folder that it is reading, and a partial write would corrupt the table.
Each write therefore goes to a new, numbered subfolder and is committed only once Spark has
written its ``_SUCCESS`` marker::

    silver_orders/write=00000001-overwrite/
    silver_orders/write=00000002-upsert-order_id/
    silver_orders/write=00000002-whole-1/

A table consists of its latest overwrite or compacted snapshot (``whole``) plus all later writes.
Each table supports one writer at a time. A snapshot reuses the sequence number of the last write
it includes, so compaction can run concurrently with that writer.
"""

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.layout import cluster_by_range
from tillhouse.operators.ranking import get_latest_per_key
from tillhouse.operators.repeats import build_duplicate_key_filter, split_by_filter
from tillhouse.sources.paths import SharedPath
from tillhouse.sources.scratch import HIGH_COMPRESSION_CODEC, create_scratch_folder

log = logging.getLogger(__name__)

# Upserts and log entries are written incrementally. Compaction is worthwhile once they exceed
# this count or reach this fraction of the base table's size.
MAX_PENDING_WRITES = 16
MAX_PENDING_SHARE = 0.5
# Upserts up to this size, or this fraction of the base table, are joined against it directly.
# For larger ones, it is cheaper to first find the keys with multiple versions by hash.
SMALL_UPSERT_BYTES = 256 << 10
SMALL_UPSERT_RATIO = 0.02


class _Write(NamedTuple):
    number: int
    mode: str
    key: tuple[str, ...] = ()

    @classmethod
    def of_folder(cls, folder: str) -> "_Write":
        number, mode, *key = folder.removeprefix("write=").split("-")
        return cls(int(number), mode, tuple(key))

    @property
    def folder(self) -> str:
        return "-".join([f"write={self.number:08d}", self.mode, *self.key])


class Store:
    """Reads and writes the tables under ``root``. Never deletes files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store on shared storage that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    def exists(self, name: str) -> bool:
        return bool(self._live_writes(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame.

        If ``schema`` is given, only those columns are read and a missing table reads as empty.
        """
        writes = self._live_writes(name)
        if not writes:
            if schema is None:
                raise FileNotFoundError(f"There is no table {name} in {self.root}")
            return create_literal_df(self.spark, [], schema)
        read_schema = (
            StructType.fromDDL(schema) if schema else self._schema(name, writes[-1])
        )
        return self._resolve(name, writes, read_schema)

    def read_matching(
        self, name: str, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Read rows matching ``lookup_df`` on ``join_keys``, a subset of the table's key columns.

        Each write is filtered before versions are resolved. If Spark knows ``lookup_df`` is small,
        only the matching rows are shuffled, regardless of the size of the table and its upserts.
        """
        writes = self._live_writes(name)
        schema = self._schema(name, writes[-1])
        keys_df = lookup_df.select(*join_keys).distinct()
        matched_df = join_null_safe(
            self._scan(name, writes, schema), keys_df, join_keys, "semi"
        )
        if upserts := [write for write in writes if write.mode == "upsert"]:
            matched_df = get_latest_per_key(matched_df, upserts[0].key, ["write"])
        return matched_df.select(*schema.names)

    def read_versions(self, name: str) -> DataFrame:
        """Read rows, including those superseded by upserts. The highest ``write`` is current."""
        writes = self._live_writes(name)
        return self._scan(name, writes, self._schema(name, writes[-1]))

    def overwrite(
        self, name: str, rows: DataFrame, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return the stored rows.

        ``cluster_by`` range-partitions the files on those columns to enable data skipping. End it
        with a unique column so that a skewed value can span multiple files.
        """
        return self._write(name, rows, "overwrite", cluster_by=cluster_by)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to the table and return the stored copy of only those rows."""
        return self._write(name, rows, "append", partition_by=partition_by)

    def add_to_log(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to a small, frequently written table, compacting it as writes accumulate."""
        if len(self._live_writes(name)) > MAX_PENDING_WRITES:
            self.compact(name)
        return self.append(name, rows)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert rows by their unique key and return the stored copy of those rows.

        New columns are appended to the table's schema and are null for existing rows. Existing
        rows are not read or rewritten; that is deferred to ``compact``.
        """
        writes = self._live_writes(name)
        if not writes:
            return self.overwrite(name, rows, cluster_by)
        empty_target_df = create_literal_df(
            self.spark, [], self._schema(name, writes[-1]).toDDL()
        )
        return self._write(
            name, union_all([empty_target_df, rows]), "upsert", key, cluster_by
        )

    def compact(self, name: str, cluster_by: Sequence[str] = ()) -> bool:
        """Compact the table if its pending writes cross the count or size threshold.

        Return whether compaction ran. Safe to run concurrently with a writer, such as a stream.
        """
        writes = self._live_writes(name)
        if len(writes) < 2:
            return False
        folders = [SharedPath(self.spark, self._path(name, write)) for write in writes]
        base_size, *pending_sizes = (folder.size() for folder in folders)
        if (
            len(writes) <= MAX_PENDING_WRITES
            and sum(pending_sizes) < MAX_PENDING_SHARE * base_size
        ):
            return False
        last_number = writes[-1].number
        attempt = sum(write.number == last_number for write in self._all_writes(name))
        children = (child for folder in folders for child in folder.child_names())
        partition_by = sorted(
            {child.split("=")[0] for child in children if "=" in child}
        )
        snapshot_df = self._resolve(name, writes, self._schema(name, writes[-1]))
        self._save(
            name,
            _Write(last_number, "whole", (str(attempt),)),
            snapshot_df,
            cluster_by,
            partition_by,
        )
        return True

    def superseded_folders(self, name: str) -> list[str]:
        """List the folders of superseded or aborted writes, which a retention job may delete."""
        live_writes = self._live_writes(name)
        earlier_writes = [
            write
            for write in self._all_writes(name)
            if live_writes and write < live_writes[-1]
        ]
        return [
            self._path(name, write)
            for write in earlier_writes
            if write not in live_writes
        ]

    def _resolve(
        self, name: str, writes: Sequence[_Write], schema: StructType
    ) -> DataFrame:
        """Merge the given writes, keeping only the latest version of each upserted key."""
        first_upsert = next((write for write in writes if write.mode == "upsert"), None)
        if first_upsert is None:
            return self._scan(name, writes, schema).select(*schema.names)
        split_idx = writes.index(first_upsert)
        key = first_upsert.key
        base_df, changes_df = (
            self._scan(name, part, schema)
            for part in (writes[:split_idx], writes[split_idx:])
        )
        sizes = [
            SharedPath(self.spark, self._path(name, write)).size() for write in writes
        ]
        single_version_dfs = []
        if sum(sizes[split_idx:]) > max(
            SMALL_UPSERT_BYTES, SMALL_UPSERT_RATIO * sum(sizes[:split_idx])
        ):
            duplicate_key_filter = build_duplicate_key_filter(
                base_df.unionByName(changes_df), key
            )
            base_df, unchanged_df = split_by_filter(base_df, duplicate_key_filter, key)
            changes_df, inserted_df = split_by_filter(
                changes_df, duplicate_key_filter, key
            )
            single_version_dfs = [unchanged_df, inserted_df]
        unmatched_df = join_null_safe(base_df, changes_df, key, "anti")
        current_dfs = [
            unmatched_df,
            get_latest_per_key(changes_df, key, ["write"]),
            *single_version_dfs,
        ]
        return union_all(current_dfs).select(*schema.names)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        mode: str,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        next_number = 1 + max(
            (write.number for write in self._all_writes(name)), default=0
        )
        return self._save(
            name, _Write(next_number, mode, tuple(key)), rows, cluster_by, partition_by
        )

    def _save(
        self,
        name: str,
        write: _Write,
        rows: DataFrame,
        cluster_by: Sequence[str],
        partition_by: Sequence[str],
    ) -> DataFrame:
        path = self._path(name, write)
        rows = cluster_by_range(rows, cluster_by)
        start_time = time.monotonic()
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            path,
            "errorifexists",
            list(partition_by),
            compression=HIGH_COMPRESSION_CODEC,
        )
        log.info(
            "Stored %s (%s) in %.1f s", name, write.mode, time.monotonic() - start_time
        )
        self._schemas[path] = rows.schema
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def _path(self, name: str, write: _Write) -> str:
        return f"{self.root}/{name}/{write.folder}"

    def _all_writes(self, name: str) -> list[_Write]:
        folders = SharedPath(self.spark, f"{self.root}/{name}").child_names()
        return [
            _Write.of_folder(folder)
            for folder in folders
            if folder.startswith("write=")
        ]

    def _live_writes(self, name: str) -> list[_Write]:
        """List committed writes, oldest first, starting at the latest overwrite or snapshot."""
        table_path = SharedPath(self.spark, f"{self.root}/{name}")
        live_writes = []
        for write in reversed(self._all_writes(name)):
            if table_path.holds(f"{write.folder}/_SUCCESS"):
                live_writes.insert(0, write)
                if write.mode in ("overwrite", "whole"):
                    break
        return live_writes

    def _schema(self, name: str, write: _Write) -> StructType:
        path = self._path(name, write)
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self._schemas[path]

    def _scan(
        self, name: str, writes: Sequence[_Write], schema: StructType
    ) -> DataFrame:
        """Read the given writes, with the ``write`` partition column identifying each folder."""
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*[self._path(name, write) for write in writes])
