import gzip
from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import write_files
from tests.compare import collect_by_key, collect_rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources import store as store_module
from tillhouse.sources.paths import SharedPath
from tillhouse.sources.scratch import (
    CHECKPOINT_DIR,
    materialized,
    create_scratch_folder,
)
from tillhouse.sources.store import Store

SCHEMA = "id string, value int"


@pytest.fixture
def rows(spark):
    return lambda values: create_literal_df(spark, values.items(), SCHEMA)


def reopen_and_read(store: Store) -> dict:
    return collect_by_key(Store(store.spark, store.root).read("t"), "id", "value")


def test_reading_missing_table_raises_unless_schema_is_given(store):
    assert collect_rows(store.read("t", SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_table_can_be_overwritten_from_itself(store, rows):
    store.append("t", rows({"a": 1}))
    store.append("t", rows({"b": 2}))
    snapshot = store.read("t")
    store.overwrite("t", snapshot.withColumn("value", F.col("value") * 10))
    assert reopen_and_read(store) == {"a": 10, "b": 20}
    assert collect_by_key(snapshot, "id", "value") == {"a": 1, "b": 2}
    assert len(store.superseded_folders("t")) == 2


def test_reads_return_latest_upsert_before_and_after_compaction(
    store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_WRITES", 2)
    monkeypatch.setattr(store_module, "MAX_PENDING_SHARE", 100)
    expected = {}
    for updates in [{"a": 1, None: 1, "": 1}, {None: 2, "b": 2}, {None: 3}, {"a": 4}]:
        store.upsert("t", rows(updates), ["id"])
        expected |= updates
        assert reopen_and_read(store) == expected
        store.compact("t")
        matching = store.read_matching("t", rows({None: 0, "z": 0}), ["id"])
        assert reopen_and_read(store) == expected and collect_rows(matching) == [
            (None, expected[None])
        ]
    assert len(store.superseded_folders("t")) == 3


def test_table_is_rewritten_only_by_compaction_above_change_threshold(
    spark, store, monkeypatch
):
    def make_df(count: int):
        return spark.range(0, count, 1, 1).selectExpr(
            "md5(string(id)) AS id", f"{count} AS value"
        )

    store.upsert("t", make_df(2000), ["id"])
    store.upsert("t", make_df(1), ["id"])
    assert not store.compact("t")
    with monkeypatch.context() as patch:
        patch.setattr(store_module, "MAX_PENDING_WRITES", 1)
        store.upsert("t", make_df(1500), ["id"])
    assert store.superseded_folders("t") == []
    assert store.compact("t") and len(store.superseded_folders("t")) == 3


def test_compaction_preserves_concurrent_upsert(store, rows, monkeypatch):
    for updates in ({"a": 1, "b": 1}, {"a": 2}):
        store.upsert("t", rows(updates), ["id"])
    original_save = store._save

    def save_after_concurrent_upsert(*args):
        Store(store.spark, store.root).upsert("t", rows({"b": 3}), ["id"])
        return original_save(*args)

    monkeypatch.setattr(store, "_save", save_after_concurrent_upsert)
    assert store.compact("t")
    assert reopen_and_read(store) == {"a": 2, "b": 3}


def test_log_compaction_preserves_all_entries(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_WRITES", 2)
    for i in range(4):
        assert collect_rows(store.add_to_log("t", rows({"a": i}))) == [("a", i)]
    assert sorted(collect_rows(store.read("t"))) == [("a", i) for i in range(4)]
    assert len({Path(file).parent for file in store.read("t").inputFiles()}) == 2


def test_upsert_adds_new_columns_and_preserves_existing_ones(store, rows):
    store.upsert("t", rows({"a": 1, "b": 1}), ["id"])
    store.upsert("t", rows({"b": 2}).withColumn("note", F.lit("new")), ["id"])
    store.upsert("t", rows({"c": 3}), ["id"])
    table = Store(store.spark, store.root).read("t")
    assert collect_by_key(table, "id", "value", "note") == {
        "a": (1, None),
        "b": (2, "new"),
        "c": (3, None),
    }


def test_failed_write_leaves_table_unchanged(store, rows):
    store.overwrite("t", rows({"a": 1}))
    failing_df = rows({"b": 0}).withColumn(
        "value", F.raise_error(F.col("id")).cast("int")
    )
    with pytest.raises(PySparkException):
        store.overwrite("t", failing_df)
    assert reopen_and_read(store) == {"a": 1}
    store.append("t", rows({"c": 3}))
    assert reopen_and_read(store) == {"a": 1, "c": 3}


def test_clustered_files_have_non_overlapping_ranges(spark, store, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    unclustered = spark.range(800).selectExpr("id % 40 AS day", "id")
    clustered = store.overwrite("t", unclustered, cluster_by=["day", "id"])
    file_stats = clustered.groupBy(F.input_file_name().alias("file")).agg(
        F.min("day"), F.max("day")
    )
    ranges = sorted(collect_rows(file_stats.drop("file")))
    assert len(ranges) > 1
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    with materialized(rows({"a": 1})) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(checkpoint_dir)
    assert checkpoint_dir.exists() and not file.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_change_suffixes_skips_unmatched_files_and_never_overwrites(spark, tmp_path):
    directory = SharedPath(
        spark, write_files(tmp_path, {"a.txt": "first", "_SUCCESS": ""})
    )
    directory.change_suffixes(".txt", ".log")
    assert directory.child_names() == ["_SUCCESS", "a.log"]

    write_files(tmp_path, {"a.txt": "second"})
    with pytest.raises(FileExistsError):
        directory.change_suffixes(".txt", ".log")
    assert (tmp_path / "a.log").read_text() == "first"
