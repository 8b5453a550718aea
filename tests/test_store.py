from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from riskframe.runtime import collect_at_most, checkpoint_to_shared_dir, get_shared_dir
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.store import TableStore
from tests.helpers import make_df, rows


def test_replace_can_read_from_target_table(spark, store):
    store.replace("numbers", spark.range(3))
    [old_folder] = store.folders("numbers")
    store.replace("numbers", store.read("numbers").selectExpr("id * 2 AS id"))
    assert rows(TableStore(spark, store.root).read("numbers")) == [(0,), (2,), (4,)]
    assert Path(old_folder).exists()


def test_failed_transaction_rolls_back(spark, store):
    store.replace("first", spark.range(1))
    with pytest.raises(PySparkException), store.transaction():
        store.replace("first", spark.range(5))
        store.set_note("step", 1)
        store.append("second", spark.range(5).selectExpr("1 / (id - 3) AS x"))
    assert store.names() == ["first"]
    assert store.read("first").count() == 1
    assert store.note("step") is None


def test_uncommitted_changes_are_visible_only_to_writer(spark, store):
    with store.transaction():
        store.replace("numbers", spark.range(2))
        assert store.read("numbers").count() == 2
        assert "numbers" not in TableStore(spark, store.root)
    assert "numbers" in TableStore(spark, store.root)


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        store.set_note("writer", "slow")
        TableStore(spark, store.root).set_note("writer", "fast")
    assert store.note("writer") == "fast"


def test_route_populates_matching_tables_and_leaves_others_empty(spark, store):
    numbers_df = spark.range(4).withColumn("name", expr("string(id)"))
    columns_by_table = {"even": ["id"], "odd": ["name"], "neither": ["id", "name"]}
    for _ in range(2):
        store.route(
            numbers_df,
            expr("if(id % 2 = 0, 'even', 'odd')"),
            columns_by_table,
            append=True,
        )
    assert rows(store.read("even")) == [(0,), (0,), (2,), (2,)]
    assert rows(store.read("odd")) == [("1",), ("1",), ("3",), ("3",)]
    assert store.read("neither").columns == ["id", "name"]
    assert store.read("neither").isEmpty()


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="answers"):
        store.read("answers")


@pytest.mark.parametrize("compact_above", [0.0, 1000.0])
def test_upsert_results_match_with_and_without_compaction(spark, store, compact_above):
    table, expected, base_folders = (
        KeyedTable(store, "t", ["k"], compact_above),
        {},
        set(),
    )
    for step, keys in enumerate([range(6), [2, 9], [], [2, 3], [10]]):
        table.upsert(make_df(spark, "v int, k int", [(step, key) for key in keys]))
        expected |= dict.fromkeys(keys, step)
        assert rows(table.read()) == sorted(
            (value, key) for key, value in expected.items()
        )
        base_folders.update(store.folders("t"))
    assert (len(base_folders) > 1) == (compact_above == 0)


def test_checkpoints_and_default_output_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint_to_shared_dir(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpointed_df.count() == 3
    assert TableStore(spark).root.startswith(checkpoint_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_at_most(spark.range(3), 2, "numbers")


def test_unreferenced_folders_excludes_folders_in_use(spark, store):
    assert store.unreferenced_folders() == []
    numbers_df = spark.range(4)
    store.replace("replaced", numbers_df)
    superseded_folders = store.folders("replaced")
    store.replace("replaced", numbers_df)
    for _ in range(2):
        store.append("appended", numbers_df)
    store.route(
        numbers_df, expr("if(id < 2, 'low', 'high')"), {"low": ["id"], "high": ["id"]}
    )
    store.forget("low")
    numbers_df.write.parquet(f"{store.root}/stream_sink/status=clean")
    assert store.unreferenced_folders() == superseded_folders
