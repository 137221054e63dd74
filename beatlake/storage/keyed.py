"""A merge-on-read Parquet table that supports upserts.

Each upsert writes only its changed rows to a new versioned folder, so its cost scales with the
size of the change rather than the table. Readers take the latest row for each key. Periodically
an upsert is followed by compaction into a full snapshot, and older folders are no longer read.

A table used for lookups is partitioned into buckets by a hash of its first key, and sorted by that
hash within each file. A lookup then reads only the partitions and Parquet pages for its hashes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.operators.frames import rebalance_by, create_empty_df
from beatlake.storage.files import Folder
from beatlake.storage.scratch import materialize

CHANGES_BETWEEN_SNAPSHOTS = 20
NUM_KEY_HASHES = 1 << 16
NUM_LOOKUP_BUCKETS = 16
# Above this many hashes, an IN filter skips too few pages to be worth pushing down to the scan.
SMALL_HASH_SET_THRESHOLD = 4096


class KeyedTable:
    """A table of ``schema`` under ``root`` with primary key ``keys``. Assumes a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        changes_between_snapshots: int = CHANGES_BETWEEN_SNAPSHOTS,
        for_lookups: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.keys = list(keys)
        self.changes_between_snapshots = changes_between_snapshots
        self.for_lookups = for_lookups

    def latest_version(self) -> int:
        """Return the version of the last committed upsert, or -1 if there is none."""
        active_folders = self._live_folders()
        return _parse_version(active_folders[-1]) if active_folders else -1

    def read(
        self, matching: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the latest version, or version ``as_of``. Uncommitted upserts are not visible.

        If ``matching`` is given, return only the rows whose first key appears in it.
        """
        active_folders = self._live_folders(as_of)
        if not active_folders:
            return create_empty_df(self.spark, self.schema)
        scan = self._scanner(matching)
        snapshot = scan(self.schema, active_folders[:1])
        if len(active_folders) == 1:
            return snapshot
        changes = scan(
            f"{self.schema}, deleted boolean, version bigint", active_folders[1:]
        )
        value_columns = [
            column for column in changes.columns if column not in self.keys
        ]
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(value_columns), "version").alias("row")
        )
        upserted = latest.select(*self.keys, "row.*").filter(~F.col("deleted"))
        join_condition = [snapshot[key].eqNullSafe(changes[key]) for key in self.keys]
        unchanged = snapshot.join(changes, join_condition, "left_anti")
        return upserted.select(snapshot.columns).unionByName(unchanged)

    def changed_keys(
        self, after_version: int, max_version: int | None = None
    ) -> DataFrame:
        """Return the keys upserted or deleted after a version, excluding the initial load."""
        folders = [
            x for x in self._finished_folders(max_version) if x.endswith("changes")
        ]
        folders = [name for name in folders if _parse_version(name) > after_version]
        return self._scanner(None)(self.schema, folders).select(self.keys)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace one row per key, or delete it if the optional ``deleted`` flag is true.

        Versions must increase. An already committed version is skipped, so replaying a batch
        after a failure is idempotent.
        """
        if version <= self.latest_version():
            return
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        num_active_folders = len(self._live_folders())
        if not num_active_folders:
            self._store(
                changes.filter(~F.col("deleted")).drop("deleted"), version, "snapshot"
            )
            return
        versioned_changes = changes.withColumn("version", F.lit(version).cast("bigint"))
        self._store(versioned_changes, version, "changes")
        if num_active_folders >= self.changes_between_snapshots:
            self._store(self.read(), version, "snapshot")

    def superseded_folders(self) -> list[str]:
        """Return the paths superseded by a snapshot, safe to delete once no reader uses them."""
        committed = self._finished_folders()
        return [
            self.folder / x
            for x in committed[: len(committed) - len(self._live_folders())]
        ]

    def _key_hash(self) -> Column:
        return F.pmod(F.hash(self.keys[0]), F.lit(NUM_KEY_HASHES))

    def _scanner(
        self, matching: DataFrame | None
    ) -> Callable[[str, list[str]], DataFrame]:
        """Return a function that scans folders, dropping non-matching rows before any shuffle."""
        key, hashes = self.keys[0], None
        if matching is not None:
            matching = materialize(matching.select(key).distinct(), "keys")
            if self.for_lookups:
                hashes = [
                    row[0]
                    for row in matching.select(self._key_hash()).distinct().collect()
                ]

        def scan(schema: str, folders: list[str]) -> DataFrame:
            if hashes is not None:
                buckets = {
                    f"key_bucket={key_hash % NUM_LOOKUP_BUCKETS}" for key_hash in hashes
                }
                partitions = self.folder.glob(f"{{{','.join(folders)}}}/key_bucket=*")
                folders = [
                    name for name in partitions if name.rpartition("/")[2] in buckets
                ]
            if not folders:
                return create_empty_df(self.spark, schema)
            reader = self.spark.read.schema(f"{schema}, key_hash int")
            df = reader.parquet(
                *(self.folder / name for name in folders), recursiveFileLookup=True
            )
            if hashes is not None and len(hashes) <= SMALL_HASH_SET_THRESHOLD:
                df = df.filter(f"key_hash IN ({', '.join(map(str, hashes))})")
            if matching is not None:
                df = df.join(matching, df[key].eqNullSafe(matching[key]), "left_semi")
            return df.drop("key_hash")

        return scan

    def _store(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.write
        if self.for_lookups:
            df = df.withColumn("key_hash", self._key_hash())
            df = df.withColumn("key_bucket", F.col("key_hash") % NUM_LOOKUP_BUCKETS)
            df = rebalance_by(df, "key_bucket").sortWithinPartitions(
                "key_bucket", "key_hash"
            )
            writer = df.write.partitionBy("key_bucket").option(
                "partitionOverwriteMode", "static"
            )
        writer.parquet(self.folder / f"{version:012}-{kind}", mode="overwrite")
        self.folder.write_note(f"_finished/{version:012}-{kind}", {})

    def _finished_folders(self, max_version: int | None = None) -> list[str]:
        folders = [
            path.removeprefix("_finished/")
            for path in self.folder.glob("_finished/[0-9]*")
        ]
        return [
            name
            for name in folders
            if max_version is None or _parse_version(name) <= max_version
        ]

    def _live_folders(self, as_of: int | None = None) -> list[str]:
        """Return the latest snapshot folder and the change folders committed after it."""
        folders = self._finished_folders(as_of)
        snapshot_indexes = [
            i for i, name in enumerate(folders) if name.endswith("snapshot")
        ]
        return folders[snapshot_indexes[-1] :] if snapshot_indexes else []


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
