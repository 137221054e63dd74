from pathlib import PurePath

from beatlake.storage.files import Folder
from beatlake.storage.keyed import KeyedTable
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_df
from tests.support.stops import stopped_at

SCHEMA = "key string, value int"


def test_upserts_and_deletes_persist_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], changes_between_snapshots=2
    )
    expected = {}
    for version, batch in enumerate(
        [{"a": 1, "b": 1, None: 1}, {"a": 2}, {"a": 0}, {None: 3}]
    ):
        changes = [(key, value, value == 0) for key, value in batch.items()]
        table.upsert(make_df(spark, f"{SCHEMA}, deleted boolean", changes), version)
        expected = {key: value for key, value in {**expected, **batch}.items() if value}
        assert_same_rows(table.read().collect(), expected.items())
    superseded = [PurePath(folder).name[11:] for folder in table.superseded_folders()]
    assert superseded == ["0-snapshot", "1-changes", "2-changes"]


def test_upsert_is_atomic_and_idempotent_per_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    with stopped_at(Folder, "write_note"):
        table.upsert(make_df(spark, SCHEMA, [("a", 1)]), version=0)
    assert table.read().collect() == []
    for value in (2, 3):
        table.upsert(make_df(spark, SCHEMA, [("a", value)]), version=0)
    assert table.read().collect() == [("a", 2)]


def test_lookup_prunes_buckets_and_shuffles_only_matching_rows(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], for_lookups=True)
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "1 AS value"), version=0
    )
    lookup_df = make_df(spark, SCHEMA, [("7", 0)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        table.read(matching=lookup_df).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "EqualTo(key_hash" in plan
    assert (
        len(table.read(matching=lookup_df).inputFiles())
        < len(table.read().inputFiles()) / 4
    )

    table.upsert(make_df(spark, SCHEMA, [("7", 2), ("8", 2), (None, 3)]), version=1)
    assert table.read(matching=lookup_df).collect() == [("7", 2)]
    assert table.read(matching=lookup_df, as_of=0).collect() == [("7", 1)]
    assert table.read(matching=make_df(spark, SCHEMA, [(None, 0)])).collect() == [
        (None, 3)
    ]
    assert table.read(matching=lookup_df.limit(0)).collect() == []
