"""Atomic, idempotent upserts on plain Parquet."""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.operators.frames import null_safe_join, get_latest_per_key, union_all
from barlake.sources.folders import create_marker, exists, list_folder
from barlake.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Enough for tens of gigabytes. Aim for a few gigabytes per shard.
NUM_SHARDS = 8

_TOMBSTONE_COLUMN = "is_deleted"
_VERSION = "table_version"
_KIND = "table_part"
_SHARD = "key_shard"
_SNAPSHOT, _CHANGES = "snapshot", "changes"

# Maps each shard to its base folder, followed by its change folders in commit order.
_FoldersByShard = dict[int, list[str]]


class _Commit(NamedTuple):
    version: int
    shards: int
    kind: str
    batch: str

    @property
    def marker(self) -> str:
        return f"{self.version}-{self.shards}-{self.kind}-{quote(self.batch, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> "_Commit":
        version, shards, kind, batch = marker.split("-", 3)
        return cls(int(version), int(shards), kind, unquote(batch))


class KeyedTable:
    """A merge-on-read table with one row per key, updated in named batches. Keys may be null.

    Each batch writes only its changed rows to a new folder, then creates an empty commit marker.
    Readers see only committed folders, so an interrupted write leaves the table unchanged. A
    committed batch is never reapplied.

    Data is hash-partitioned into ``shards`` on the first key column and sorted by key; the first
    batch fixes the shard count. Reads merge a shard's changes with its latest snapshot. A shard
    with more than ``compact_after`` change folders is compacted into a new snapshot. Unchanged
    shards are neither joined nor rewritten.

    Concurrent writers are not supported. Committed folders are never modified or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        shards: int = NUM_SHARDS,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.shards = shards
        self.compact_after = compact_after
        self._batches: list[str] = []
        self._live: _FoldersByShard = {}

    def has_applied(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        self._catch_up()
        return batch in self._batches

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current table version. Later batches don't affect the returned DataFrame.

        ``only`` holds the key values to filter on: the first key column and optionally others.
        Only matching shards are scanned. If ``only`` is small and cached, so that Spark knows its
        size, non-matching rows are not shuffled.
        """
        return self._assemble(self._folders_for(only), only)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the full shards that ``rows`` hash to, for callers that join the two anyway."""
        return self._assemble(self._folders_for(rows))

    def upsert(
        self, batch: str, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted``, skipping already committed batches.

        Keys must be unique across both DataFrames combined.
        """
        if self.has_applied(batch):
            logger.info("Skipped the batch %r, which %s has already", batch, self.path)
            return
        version = len(self._batches)
        changes = rows.to(self.schema).withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if deleted is not None and version:
            changes = union_all(
                [
                    changes,
                    deleted.select(*self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)),
                ]
            )
        self._write(changes, version, _CHANGES)
        changed_shards = self._with_changes(version).values()
        to_compact = [
            folders
            for folders in changed_shards
            if len(folders[1:]) > self.compact_after
        ]
        if to_compact:
            self._write(
                self._assemble(to_compact).withColumn(_TOMBSTONE_COLUMN, F.lit(False)),
                version,
                _SNAPSHOT,
            )
        commit = _Commit(
            version, self.shards, _SNAPSHOT if to_compact else _CHANGES, batch
        )
        create_marker(self.spark, f"{self.path}/_commits/{commit.marker}")
        self._take_in(commit)
        logger.info(
            "Applied the batch %r to %s as version %d", batch, self.path, version
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to expire."""
        live_folders = {
            folder for folders in self._folders_for(None) for folder in folders
        }
        return [
            folder
            for version in range(len(self._batches))
            for kind in (_CHANGES, _SNAPSHOT)
            for folder in self._written(version, kind).values()
            if folder not in live_folders
        ]

    def _assemble(
        self, shards: Collection[list[str]], only: DataFrame | None = None
    ) -> DataFrame:
        def scan(folders: list[str]) -> DataFrame:
            schema = (
                StructType(list(self.schema))
                .add(_TOMBSTONE_COLUMN, "boolean")
                .add(_VERSION, "integer")
            )
            if not folders:
                return create_empty_df(self.spark, schema)
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
            return (
                df
                if only is None
                else null_safe_join(df, only, only.columns, "left_semi")
            )

        dfs = [
            scan(
                [
                    base_folder
                    for base_folder, *change_folders in shards
                    if not change_folders
                ]
            )
        ]
        if changed_shards := [folders for folders in shards if len(folders) > 1]:
            changes = scan(
                [folder for folders in changed_shards for folder in folders[1:]]
            )
            if any(len(folders) > 2 for folders in changed_shards):
                changes = get_latest_per_key(changes, self.keys, [_VERSION])
            base_rows = scan([folders[0] for folders in changed_shards])
            dfs += [null_safe_join(base_rows, changes, self.keys, "left_anti"), changes]
        return union_all(
            df.filter(~F.col(_TOMBSTONE_COLUMN)).select(self.schema.names) for df in dfs
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        sharded = rows.withColumn(_SHARD, self._shard()).hint("rebalance", _SHARD)
        writer = sharded.sortWithinPartitions(_SHARD, *self.keys).write.partitionBy(
            _SHARD
        )
        folder = f"{self._folder(version)}/{_KIND}={kind}"
        writer.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite"
        )

    def _shard(self) -> Column:
        shard_key = F.col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        return F.pmod(F.xxhash64(shard_key), F.lit(self.shards))

    def _folders_for(self, rows: DataFrame | None) -> list[list[str]]:
        self._catch_up()
        if rows is None or not self._live:
            return list(self._live.values())
        shard_ids = sorted(
            row[0] for row in rows.select(self._shard()).distinct().collect()
        )
        return [self._live[shard] for shard in shard_ids if shard in self._live]

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={version}"

    def _written(self, version: int, kind: str) -> dict[int, str]:
        parent = f"{self._folder(version)}/{_KIND}={kind}"
        names = (
            name for name in list_folder(self.spark, parent) if name.startswith(_SHARD)
        )
        return {int(name.partition("=")[2]): f"{parent}/{name}" for name in names}

    def _with_changes(self, version: int) -> _FoldersByShard:
        changes = self._written(version, _CHANGES)
        return {
            shard: [*self._live.get(shard, []), folder]
            for shard, folder in changes.items()
        }

    def _take_in(self, commit: _Commit) -> None:
        self.shards = commit.shards
        self._live |= self._with_changes(commit.version)
        if commit.kind == _SNAPSHOT:
            snapshots = self._written(commit.version, _SNAPSHOT)
            self._live |= {shard: [folder] for shard, folder in snapshots.items()}
        self._batches.append(commit.batch)

    def _catch_up(self) -> None:
        """Load new commits, listing the markers only if the next version's folder exists."""
        if exists(self.spark, self._folder(len(self._batches))):
            markers = list_folder(self.spark, f"{self.path}/_commits")
            for commit in sorted(map(_Commit.from_marker, markers))[
                len(self._batches) :
            ]:
                self._take_in(commit)
