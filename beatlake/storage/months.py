"""A Parquet dataset partitioned by month, e.g. ``yr=2017/zmonth=02``.

Any reader can treat it as ordinary partitioned Parquet. Small metadata files, stored in folders
that Spark ignores, make jobs safe to interrupt at any point:

* ``_seals`` is the commit log, recording a digest of each month's files after a write. A month
  whose files match no commit is partially written or corrupt, and does not count as complete.
* ``_pending`` holds manifests of appends and rewrites whose data is ready in ``_staging`` but may
  be only partly applied. The next write completes them first and moves them to ``_finished``.
"""

import re
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.dates import zero_padded_month
from beatlake.functions.text import sql_name
from beatlake.operators.frames import rebalance_by, create_empty_df
from beatlake.session import run_concurrently
from beatlake.storage.files import Folder, hash_file_names

MONTH_COLUMNS = ("yr", "zmonth")
DATA_FILE_PATTERN = re.compile(r"yr=(\d+)/zmonth=(\d\d)/(.+)")

# Up to this many months, list each partition directly; above it, list the root and filter.
SMALL_MONTH_SET_THRESHOLD = 24


class Month(NamedTuple):
    """A calendar month."""

    year: int
    month: int

    @property
    def zmonth(self) -> str:
        """The month, zero-padded to two digits."""
        return f"{self.month:02}"

    @property
    def folder(self) -> str:
        """The month's partition path, relative to the dataset root."""
        return f"yr={self.year}/zmonth={self.zmonth}"

    def __str__(self) -> str:
        return f"{self.year:04}-{self.zmonth}"

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a ``YYYY-MM`` string."""
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
            raise ValueError(
                f"{text!r} is not a year and a zero-padded month, as in 2017-02"
            )
        return cls(int(text[:4]), int(text[5:]))


def list_months(years: Collection[int]) -> list[Month]:
    """Return all months of the given years, in order."""
    return [Month(year, month) for year in years for month in range(1, 13)]


def in_months(months: Collection[Month], time_column: str = "timestamp") -> Column:
    """Return a condition that is true when ``time_column`` falls in one of the given months."""
    month_keys = ", ".join(["0", *(str(100 * year + month) for year, month in months)])
    return F.expr(f"100 * year({time_column}) + month({time_column}) IN ({month_keys})")


class MonthCommit(NamedTuple):
    """A month's commit record: the digest of its file names and that of its source partition."""

    digest: str
    made_from: str | None


class MonthFolders:
    """A month-partitioned dataset under ``root``. ``schema`` must include ``timestamp``.

    Jobs may overwrite different months concurrently. Appends and rewrites assume a single
    writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        files_per_month: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.files_per_month = files_per_month

    def files(self, months: Collection[Month] | None = None) -> dict[Month, list[str]]:
        """Return the data file names for each of ``months`` (default: all) that has any."""
        if months is None:
            return self._list("", "yr=*/zmonth=*")
        if len(months) > SMALL_MONTH_SET_THRESHOLD:
            files_by_month = self.files()
            return {
                month: files_by_month[month]
                for month in months
                if month in files_by_month
            }
        partitions = ",".join(month.folder for month in months)
        return self._list("", f"{{{partitions}}}") if months else {}

    def complete(
        self, months: Collection[Month] | None = None
    ) -> dict[Month, MonthCommit]:
        """Return the commit for each of ``months`` (default: all) whose current files match one."""
        unmatched = {
            str(x): hash_file_names(names) for x, names in self.files(months).items()
        }
        commits = {}
        for commit_file in reversed(self.folder.glob("_seals/*.json")):
            if not unmatched:
                break
            for month, (digest, source_digest) in self.folder.read_note(
                commit_file
            ).items():
                if unmatched.get(month) == digest:
                    commits[Month.parse(month)] = MonthCommit(
                        unmatched.pop(month), source_digest
                    )
        return dict(sorted(commits.items()))

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read ``months`` (default: all), including the partition columns ``yr`` and ``zmonth``.

        Other partitions are pruned, and a missing partition is treated as empty.
        """
        schema = f"{self.schema}, yr int, zmonth string"
        reader = self.spark.read.schema(schema).option("basePath", self.folder.root)
        if months is None:
            year_folders = self.folder.glob("yr=*")
            return (
                reader.parquet(self.folder.root)
                if year_folders
                else create_empty_df(self.spark, schema)
            )
        files_by_month = self.files(months)
        if not files_by_month:
            return create_empty_df(self.spark, schema)
        if len(files_by_month) <= SMALL_MONTH_SET_THRESHOLD:
            return reader.parquet(
                *(self.folder / month.folder for month in files_by_month)
            )
        month_keys = ", ".join(
            f"'{month.year}-{month.zmonth}'" for month in files_by_month
        )
        return reader.parquet(self.folder.root).filter(
            f"concat(yr, '-', zmonth) IN ({month_keys})"
        )

    def with_stored_columns(self, months: Collection[Month]) -> "MonthFolders":
        """Return this dataset with the merged schema of all files in the given months."""
        reader = self.spark.read.options(mergeSchema="true", recursiveFileLookup="true")
        schema = reader.parquet(
            *(self.folder / month.folder for month in months)
        ).schema
        return MonthFolders(
            self.spark, self.folder.root, schema.toDDL(), self.files_per_month
        )

    def loads(self) -> dict[str, list[Month]]:
        """Return the months written by each committed append, keyed by load ID."""
        self.finish_pending()
        paths = self.folder.glob("_finished/load-*.json")
        load_ids = [
            path.removeprefix("_finished/load-").removesuffix(".json") for path in paths
        ]
        return {
            x: _get_changed_months(self.folder.read_note(path))
            for x, path in zip(load_ids, paths)
        }

    def finished_load(self, load_id: str) -> list[Month] | None:
        """Return the months written by the append with this load ID, or None if there is none."""
        if not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(
                f"load id {load_id!r} may hold only letters, digits and _ . -"
            )
        self.finish_pending()
        path = f"_finished/load-{load_id}.json"
        return (
            _get_changed_months(self.folder.read_note(path))
            if self.folder.exists(path)
            else None
        )

    def retire(self, months: Collection[Month]) -> None:
        """Remove the given months from the dataset by archiving their partitions."""
        self.finish_pending()
        for month in months:
            self.folder.retire(month.folder)

    def overwrite(
        self,
        df: DataFrame,
        source_commits: Mapping[Month, MonthCommit] | None = None,
        months: Collection[Month] | None = None,
    ) -> None:
        """Overwrite only the month partitions present in ``df``, in a single Spark job.

        ``source_commits`` holds the commits of the input partitions, so that a later run can
        detect whether its input has changed. If it or ``months`` specifies which months ``df``
        can contain, only those partitions are listed.
        """
        self.finish_pending()
        files_before = self.files(months or source_commits)
        self._replace_months(self._arranged(df).write)
        files_after = self.files(months or source_commits)
        written = {
            month: names
            for month, names in files_after.items()
            if names != files_before.get(month)
        }
        self._seal(written, source_commits)

    def append(self, df: DataFrame, load_id: str) -> list[Month]:
        """Append ``df`` exactly once per ``load_id`` and return the affected months."""
        if (months := self.finished_load(load_id)) is not None:
            return months

        staging = self.folder.new_subfolder("_staging/load")
        self._arranged(df).write.parquet(
            self.folder / staging.name, mode="append", partitionBy=list(MONTH_COLUMNS)
        )
        months = list(self._list(f"{staging.name}/", "yr=*/zmonth=*"))
        if incomplete := sorted(set(self.files(months)) - set(self.complete(months))):
            staging.discard()
            raise ValueError(
                f"cannot add to half-written months: {', '.join(map(str, incomplete))}"
            )
        self._carry_out(f"load-{load_id}", {"staging": staging.name, "months": months})
        staging.discard()
        return months

    def rewrite(
        self, df: DataFrame, months: Collection[Month], rows_per_file: int
    ) -> None:
        """Rewrite months with data read from those same months, with one file per ``file_no``.

        An in-place overwrite would lose a month if it failed between deleting the old partition
        and moving in the new one, so the data is staged first and written from the staged copy.
        """
        staging = self.folder.new_subfolder("_staging/rewrite")
        df.write.parquet(self.folder / staging.name, mode="append")
        manifest = {
            "staging": staging.name,
            "months": list(months),
            "rows_per_file": rows_per_file,
        }
        self._carry_out(f"rewrite-{uuid.uuid4().hex}", manifest)
        staging.discard()

    def finish_pending(self) -> None:
        """Complete all pending appends and rewrites, including those of an interrupted run."""
        for manifest_path in self.folder.glob("_pending/*.json"):
            manifest = self.folder.read_note(manifest_path)
            if "rows_per_file" in manifest:
                self._write_back(
                    manifest["staging"],
                    _get_changed_months(manifest),
                    manifest["rows_per_file"],
                )
            else:
                self._move_in(manifest["staging"], _get_changed_months(manifest))
            self.folder.move(
                manifest_path, manifest_path.replace("_pending", "_finished", 1)
            )

    def _carry_out(self, operation_id: str, manifest: dict) -> None:
        self.folder.write_note(f"_pending/{operation_id}.json", manifest)
        self.finish_pending()

    def _move_in(self, staging_path: str, months: list[Month]) -> None:
        paths_by_year = defaultdict(list)
        for month, names in self._list(f"{staging_path}/", "yr=*/zmonth=*").items():
            paths_by_year[month.year] += [f"{month.folder}/{name}" for name in names]

        def move_files(paths: list[str]) -> None:
            for path in paths:
                self.folder.move(f"{staging_path}/{path}", path)

        run_concurrently(self.spark, move_files, paths_by_year.values())
        self._seal(self.files(months))

    def _write_back(
        self, staging_path: str, months: list[Month], rows_per_file: int
    ) -> None:
        staged = self.spark.read.parquet(self.folder / staging_path)
        num_partitions = max(
            ceil(staged.count() / rows_per_file),
            self.spark.sparkContext.defaultParallelism,
        )
        repartitioned = staged.repartition(
            num_partitions, *MONTH_COLUMNS, "file_no"
        ).drop("file_no")
        self._replace_months(
            repartitioned.write.option("maxRecordsPerFile", rows_per_file)
        )
        self._seal(self.files(months))

    def _replace_months(self, writer: DataFrameWriter) -> None:
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.root, mode="overwrite", partitionBy=list(MONTH_COLUMNS)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the month columns and repartition, so tasks don't each write to every month."""
        df = df.withColumns(
            {"yr": F.year("timestamp"), "zmonth": zero_padded_month("timestamp")}
        )
        if self.files_per_month is None:
            return rebalance_by(df, *MONTH_COLUMNS)
        num_files = self.files_per_month
        num_partitions = max(
            num_files, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        month_offset = (
            F.col("yr").cast("bigint") * 12 + F.month("timestamp")
        ) * num_files
        file_no = F.pmod(F.xxhash64(*map(sql_name, df.columns)), F.lit(num_files))
        return df.repartitionById(
            num_partitions, ((month_offset + file_no) % num_partitions).cast("int")
        )

    def _seal(
        self,
        files: Mapping[Month, list[str]],
        source_commits: Mapping[Month, MonthCommit] | None = None,
    ) -> None:
        source_digests = {
            month: commit.digest for month, commit in (source_commits or {}).items()
        }
        commits = {
            str(x): MonthCommit(hash_file_names(names), source_digests.get(x))
            for x, names in files.items()
        }
        if commits:
            self.folder.write_note(
                f"_seals/{time.time_ns()}-{uuid.uuid4().hex[:8]}.json", commits
            )

    def _list(self, prefix: str, partition_glob: str) -> dict[Month, list[str]]:
        files_by_month = defaultdict(list)
        for path in self.folder.glob(f"{prefix}{partition_glob}/[!_.]*"):
            year, month, name = DATA_FILE_PATTERN.fullmatch(
                path.removeprefix(prefix)
            ).groups()
            files_by_month[Month(int(year), int(month))].append(name)
        return dict(sorted(files_by_month.items()))


def _get_changed_months(manifest: dict) -> list[Month]:
    return [Month(*month) for month in manifest["months"]]
