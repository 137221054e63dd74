from datetime import datetime

import pytest

from beatlake.operators import frames
from beatlake.plans.compaction import compact
from beatlake.storage.files import Folder
from beatlake.storage.months import Month, MonthFolders
from tests.support.rows import column, make_df, local_path
from tests.support.stops import stopped_at

SCHEMA = "timestamp timestamp_ntz, id bigint"
JANUARY, FEBRUARY, MARCH = (Month(2017, month) for month in (1, 2, 3))


@pytest.fixture
def folders(spark, tmp_path):
    return MonthFolders(spark, str(tmp_path), SCHEMA)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from IDs, using ``id // 100`` as the month."""
    return lambda *ids: make_df(
        spark, SCHEMA, [(datetime(2017, x // 100, 1), x) for x in ids]
    )


def get_data_file_path(folders, month):
    return local_path(folders.folder / month.folder) / folders.files()[month][0]


def test_overwrite_replaces_only_partitions_in_input(folders, rows):
    folders.overwrite(rows(101, 201))
    folders.overwrite(rows(202, 301))
    assert column(folders.read(), "id") == [101, 202, 301]
    assert list(folders.complete()) == [JANUARY, FEBRUARY, MARCH]


def test_read_prunes_partitions_and_treats_missing_as_empty(folders, rows):
    assert folders.read().count() == 0
    folders.overwrite(rows(101, 201))
    get_data_file_path(folders, FEBRUARY).write_text("damaged on purpose")
    assert folders.read([JANUARY, MARCH]).collect() == [
        (datetime(2017, 1, 1), 101, 2017, "01")
    ]
    assert folders.read([MARCH]).count() == 0


def test_interrupted_write_leaves_partition_incomplete(folders, rows):
    folders.overwrite(rows(101, 201))
    with stopped_at(Folder, "write_note"):
        folders.overwrite(rows(202))
    assert list(folders.complete()) == [JANUARY]
    with pytest.raises(ValueError, match="half-written months: 2017-02"):
        folders.append(rows(203), "late")


def test_append_is_idempotent_after_interruption(folders, rows):
    folders.overwrite(rows(101))
    with stopped_at(Folder, "move", call=3):
        folders.append(rows(102, 201, 301), "late")
    assert column(folders.read(), "id") == [101, 102]
    for _ in range(2):
        assert folders.append(rows(102, 201, 301), "late") == [JANUARY, FEBRUARY, MARCH]
    assert column(folders.read(), "id") == [101, 102, 201, 301]


def test_files_per_month_is_configurable(spark, tmp_path, rows):
    folders = MonthFolders(spark, str(tmp_path), SCHEMA, files_per_month=3)
    folders.overwrite(rows(*range(100, 300)))
    assert [len(names) for names in folders.files().values()] == [3, 3]


def test_skewed_partition_is_split_across_tasks(spark, folders, monkeypatch):
    monkeypatch.setattr(frames, "TASK_BYTES", 0)
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "make_timestamp_ntz(2017, IF(id < 10, 1, 2), 1, 0, 0, 0) AS timestamp", "id"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        folders.overwrite(skewed_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(folders.files()[JANUARY]) == 1 < len(folders.files()[FEBRUARY])


def test_compaction_minimizes_file_count_and_skips_compact_partitions(folders, rows):
    for batch_id in range(4):
        folders.append(rows(101, 102, *[201] * (batch_id == 0)), f"load-{batch_id}")
    february_files = folders.files([FEBRUARY])
    assert compact(folders, rows_per_file=3) == [JANUARY]
    row_counts_df = folders.read([JANUARY]).groupBy("_metadata.file_name").count()
    assert column(row_counts_df, "count") == [2, 3, 3]
    assert column(folders.read(), "id") == [101] * 4 + [102] * 4 + [201]
    assert folders.files([FEBRUARY]) == february_files
    assert compact(folders, rows_per_file=3) == []


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(folders, rows):
    folders.overwrite(rows(101))
    folders.append(rows(102), "late")
    with stopped_at(MonthFolders, "_replace_months"):
        compact(folders)
    # Simulate an interruption partway through replacing the old files.
    get_data_file_path(folders, JANUARY).unlink()
    compact(folders)
    assert column(folders.read(), "id") == [101, 102]
    assert len(folders.files()[JANUARY]) == 1
    assert JANUARY in folders.complete()
