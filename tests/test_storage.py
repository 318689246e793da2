"""Tests that keyed tables tolerate failures and replays, and never delete another run's data."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairlead.operators.frames import literal_frame
from fairlead.storage import folders
from fairlead.storage.keyed_table import KeyedTable

SCHEMA = "key string, value bigint"


def upsert(table, changes, batch_id):
    changes_df = literal_frame(table.spark, changes.items(), SCHEMA)
    table.upsert(changes_df, batch_id, delete_if=col("value") < 0)


def read_table_as_dict(table):
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_inserts_updates_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "odd [name] 100%"), SCHEMA, ["key"], max_changes=2
    )
    batches = [
        {"a": 1, None: 2, "x": -1},
        {"a": 3},
        {None: -1, "b": 4},
        {"a": -1},
        {},
        {None: 5},
    ]
    expected = {}
    assert read_table_as_dict(table) == expected
    for batch_id, changes in enumerate(batches):
        upsert(table, changes, batch_id)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert read_table_as_dict(table) == expected


def test_replayed_batches_are_not_double_counted(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], combine=sum_by_key, max_changes=1
    )
    for batch_id in [1, 2, 2, 1, 3, 4, 3]:
        upsert(table, {"a": batch_id}, batch_id)
    assert read_table_as_dict(table) == {"a": 10}


def test_failed_batch_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    upsert(table, {"a": 1}, 1)
    failing_df = spark.range(8).selectExpr(
        "string(id) key", "IF(id < 7, id, raise_error('x')) value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, 2)
    assert (read_table_as_dict(table), table.last_batch()) == ({"a": 1}, 1)
    upsert(table, {"b": 2}, 2)
    assert read_table_as_dict(table) == {"a": 1, "b": 2}


def test_writer_deletes_only_its_own_stale_folders(spark, tmp_path):
    df = literal_frame(spark, [("a", 1)], SCHEMA)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).replace(df, 1)
    second_writer = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (2, 3, 4):
        second_writer.replace(df, batch_id)
    assert sorted(int(folder.stem) for folder in tmp_path.glob("*.full")) == [1, 3, 4]


def test_materialize_parquet_overwrites_only_managed_outputs(spark, tmp_path):
    managed_path = str(tmp_path / "ours")
    external_path = str(tmp_path / "theirs")
    assert [
        folders.materialize_parquet(spark.range(size), managed_path).count()
        for size in (3, 2)
    ] == [3, 2]
    spark.range(5).write.parquet(external_path)
    with pytest.raises(FileExistsError):
        folders.materialize_parquet(spark.range(1), external_path)
    assert spark.read.parquet(external_path).count() == 5


def test_temp_folders_are_unique_and_inside_shared_folder(spark):
    first, second = (folders.create_temp_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(folders.shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
