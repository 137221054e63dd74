"""The landing zone: downloaded files under ``raw/csv/<city slug>/``.

An *export* is a landed ``.csv`` file. Its first line is the header, and each subsequent non-blank
line is a *record*. Rows read from an export include its ``file_path`` relative to the lake root.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from beatlake.functions.csv_text import is_record, split_fields
from beatlake.functions.paths import CSV_SUFFIX
from beatlake.operators.frames import create_empty_df, union_all
from beatlake.operators.records import (
    filter_by_layout,
    build_typed_columns,
    cast_records,
    with_parsed_fields,
)
from beatlake.session import run_concurrently
from beatlake.sources.spec import Layout, Source
from beatlake.storage.files import Folder, escape_glob
from beatlake.storage.scratch import materialize

# A file is written by a single task. To parallelise the write, an export is landed as a folder
# named after the file, containing consecutive chunks that each start with the header. The readers
# support both chunked folders and plain downloaded files.
LINES_PER_CHUNK = 250_000
CHUNK_PREFIX = "piece@"

# Matches what Hadoop would interpret as a scheme, glob, hidden file, parent directory or empty
# segment, plus the characters reserved for escapes and chunk names.
UNSAFE_PATH_PATTERN = re.compile(r"[%@:*?\[\]{}\\\x00-\x1f]|(?<![^/])[_./]|/\Z")

LANDING_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"{{*{CSV_SUFFIX},part-*}}",
}
STORED_LINES_SCHEMA = (
    "file_path string, uri string, block_start bigint, line_text string"
)


def escape_path(path: str) -> str:
    """Percent-encode unsafe characters, preventing path traversal. Ordinary paths are unchanged."""
    return UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", path)


class Landing:
    """Reads and writes files in the landing zone of the lake at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def land(self, lines: DataFrame, lines_per_piece: int = LINES_PER_CHUNK) -> None:
        """Write rows of ``file_path``, ``line_no`` and ``line_text`` as files, in line order.

        Each file is published atomically with a single rename. Existing files are not overwritten.
        """
        lines = lines.withColumn("stretch", F.expr(f"line_no DIV {lines_per_piece}"))
        ranges = materialize(
            _assign_line_ranges_to_chunks(lines, lines_per_piece), "stretches"
        )
        files = ranges.groupBy("file_path", "file_key").agg(F.max("piece_no")).collect()
        columns = [
            "file_key",
            F.format_string("%08d", "piece_no").alias(CHUNK_PREFIX),
            "line_no",
        ]
        chunked_lines = lines.join(ranges, ["file_path", "stretch"]).select(
            *columns, "line_text"
        )
        if any(num_chunks > 1 for *_, num_chunks in files):
            later_chunks = (
                ranges.filter(F.col("piece_no") > 1).drop("stretch").distinct()
            )
            later_chunks = later_chunks.withColumnRenamed("header_no", "line_no")
            headers = lines.join(later_chunks, ["file_path", "line_no"])
            chunked_lines = chunked_lines.union(headers.select(*columns, "line_text"))

        staging = self.folder.new_subfolder("_staging/landing")
        (
            chunked_lines.repartition("file_key", CHUNK_PREFIX)
            .sortWithinPartitions("file_key", CHUNK_PREFIX, "line_no")
            .drop("line_no")
            .write.partitionBy("file_key", CHUNK_PREFIX)
            .options(maxRecordsPerFile=0, compression="none")
            .mode("append")
            .text(self.folder / staging.name)
        )

        def publish(file: Row) -> None:
            target = escape_path(file.file_path)
            if not self.folder.exists(target):
                self.folder.move(f"{staging.name}/file_key={file.file_key}", target)

        def get_path_depth(file: Row) -> int:
            return file.file_path.count("/")

        for _, files_at_depth in groupby(
            sorted(files, key=get_path_depth), get_path_depth
        ):
            run_concurrently(self.spark, publish, files_at_depth)
        staging.discard()

    def exports(self, path: str) -> DataFrame:
        """List the ``file_path`` of each export at or under a path, without opening any files.

        ``version`` combines the size and modification time, and ``stored_as`` is the physical path
        in storage.
        """
        if not self.folder.exists(path):
            return create_empty_df(
                self.spark, "file_path string, version string, stored_as string"
            )
        reader = self.spark.read.format("binaryFile").options(**LANDING_READ_OPTIONS)
        files = reader.load(escape_glob(self.folder / path))
        version = F.concat_ws(
            "-", F.sum("length"), F.unix_millis(F.max("modificationTime"))
        )
        by_export = files.groupBy(self._file_path("_metadata.file_path"))
        stored_as = F.min(_unescape(self._relative("_metadata.file_path"))).alias(
            "stored_as"
        )
        return by_export.agg(version.alias("version"), stored_as).filter(_is_export())

    def count_files(self, source: Source) -> int:
        """Count the input files of a city's export stream. Each chunk counts as one file."""
        return len(self._lines([source.landing_prefix]).inputFiles())

    def read(self, source: Source, *paths: str) -> DataFrame:
        """Read typed records from a city's exports, or from those at or under the given paths."""
        lines = self._lines(paths or [source.landing_prefix])

        def read_layout(layout: Layout) -> DataFrame:
            records = with_parsed_fields(
                _records(filter_by_layout(lines, source, layout)), source
            )
            return records.select("file_path", *build_typed_columns(source, layout))

        return union_all(map(read_layout, source.layouts))

    def read_stream(
        self, source: Source, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream typed records from a city's exports, picking up new files as they land.

        All layouts share one stream source, so a checkpoint stays valid when a layout is added.
        """
        reader = self.spark.readStream.options(**LANDING_READ_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        self.folder.make(source.landing_prefix)
        lines = self._located(reader.text(self.folder / source.landing_prefix))
        return cast_records(with_parsed_fields(_records(lines), source), source)

    def headers(self, *paths: str) -> DataFrame:
        """Return ``file_path`` and header ``names``, reading only the first block of each file."""
        lines = _with_row_order(self._lines(paths).filter(F.col("block_start") == 0))
        headers = lines.groupBy("file_path").agg(
            F.min_by("line_text", "order").alias("header")
        )
        return headers.select("file_path", split_fields("header").alias("names"))

    def line_counts(self, sources: Sequence[Source]) -> DataFrame:
        """Return the ``file_path`` and ``line_count`` of each export, read as plain text."""
        lines = self._lines([source.landing_prefix for source in sources])
        chunk_counts = lines.groupBy("file_path", "uri").count()
        data_line_count = F.sum(F.col("count") - 1)
        return chunk_counts.groupBy("file_path").agg(
            (data_line_count + 1).alias("line_count")
        )

    def numbered_lines(self, sources: Sequence[Source]) -> DataFrame:
        """Read the exports as rows of ``file_path``, ``line_no`` and ``line_text``.

        Lines are numbered within each file block and then offset by the line counts of the
        preceding blocks, so a large file never has to go through a single task.
        """
        block_keys = ["uri", "block_start"]
        block_window = Window.partitionBy(*block_keys).orderBy("order")
        lines = _with_row_order(
            self._lines([source.landing_prefix for source in sources])
        )
        lines = lines.withColumn("row", F.row_number().over(block_window))
        is_later_chunk = F.col("uri").rlike(rf"/{CHUNK_PREFIX}=(?!0*1/)")
        lines = lines.filter(
            ~(is_later_chunk & (F.col("block_start") == 0) & (F.col("row") == 1))
        )

        file_window = Window.partitionBy("file_path").orderBy(*block_keys)
        offsets = (
            lines.groupBy("file_path", *block_keys)
            .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
            .select(
                *block_keys,
                (F.sum("lines").over(file_window) - F.col("last_row")).alias("shift"),
            )
        )
        line_no = (F.col("shift") + F.col("row")).alias("line_no")
        return lines.join(offsets, block_keys).select("file_path", line_no, "line_text")

    def _lines(self, folders: Sequence[str]) -> DataFrame:
        paths = [escape_glob(self.folder / x) for x in folders if self.folder.exists(x)]
        if not paths:
            return create_empty_df(self.spark, STORED_LINES_SCHEMA)
        return self._located(
            self.spark.read.options(**LANDING_READ_OPTIONS).text(paths)
        )

    def _located(self, raw_lines: DataFrame) -> DataFrame:
        return raw_lines.select(
            self._file_path("_metadata.file_path"),
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line_text"),
        ).filter(_is_export())

    def _relative(self, uri: str) -> Column:
        root = self.folder.uri_path
        return F.substring_index(
            F.substr(uri, F.instr(uri, root) + len(root)), f"/{CHUNK_PREFIX}", 1
        )

    def _file_path(self, uri: str) -> Column:
        rel_path = self._relative(uri)
        # Decode twice: once for the URI encoding and once for escape_path.
        unescaped = _unescape(_unescape(rel_path))
        return (
            F.when(rel_path.contains("%"), unescaped)
            .otherwise(rel_path)
            .alias("file_path")
        )


def _is_export() -> Column:
    return F.col("file_path").endswith(CSV_SUFFIX)


def _with_row_order(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order", F.monotonically_increasing_id())


def _records(lines: DataFrame) -> DataFrame:
    """Drop blank lines and the first line of each physical file, regardless of its content.

    Spark's CSV reader would treat the first non-blank line as the header and skip tab-only lines.
    The text reader keeps all lines but doesn't number them, so each task detects file boundaries
    from one hash per line. The text stays in the JVM and no shuffle is needed.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = np.zeros(1, np.int64)
        for batch in batches:
            values = np.concatenate([previous, batch.to_numpy()])
            previous = values[-1:]
            yield pa.array(values[1:] != values[:-1])

    is_new_block = differs_from_previous.asNondeterministic()(
        F.xxhash64("uri", "block_start")
    )
    flagged_lines = lines.withColumn("new_block", is_new_block)
    is_header = F.col("new_block") & (F.col("block_start") == 0)
    # Use a single predicate so the blank-line filter can't be pushed below header detection.
    return flagged_lines.filter(
        is_record(F.when(is_header, "").otherwise(F.col("line_text")))
    )


def _unescape(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _assign_line_ranges_to_chunks(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    """Assign each line number range (``stretch``) of a file to a chunk.

    Chunks are sized by actual line counts, so gaps in the numbering don't produce small chunks.
    """
    file_window = Window.partitionBy("file_path")
    line_offset = F.sum("lines").over(file_window.orderBy("stretch")) - F.col("lines")
    return (
        lines.groupBy("file_path", "stretch")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
        .withColumn("piece_no", F.floor(line_offset / lines_per_piece) + 1)
        .select(
            "file_path",
            "stretch",
            "piece_no",
            F.md5("file_path").alias("file_key"),
            F.min("first_line").over(file_window).alias("header_no"),
        )
    )
