"""Tests for store commits, merges and staging in the checkpoint directory."""

from types import SimpleNamespace

import pytest

from lotatlas import workspace
from lotatlas.sources.files import HadoopFileSystem
from lotatlas.sources.store import Store, read_table
from lotatlas.sources.tables import GEOCODE_LEDGER, LOTS, Table
from lotatlas.streaming import outputs
from tests import rows
from tests.support import append_file, settings, write_tables

NOTES = Table("notes", ("topic",), "topic string, number bigint")


def notes(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, pairs))} AS notes(topic, number)"
    )


def read_notes(store):
    return sorted(map(tuple, store.read(NOTES).collect()))


def test_writes_are_isolated_until_committed(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace(NOTES, notes(spark, ("a", 1)))
    assert read_notes(writer) == [("a", 1)]
    assert not Store(spark, tmp_path).has(NOTES)
    writer.commit("job", {"step": 1})
    reader = Store(spark, tmp_path)
    writer.replace(NOTES, notes(spark, ("b", 2)))
    writer.commit("job", {"step": 2})
    assert (read_notes(reader), reader.mark("job")) == ([("a", 1)], {"step": 1})
    assert read_notes(Store(spark, tmp_path)) == [("b", 2)]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit("job", "first")
    with pytest.raises(FileExistsError):
        second_writer.commit("job", "second")
    assert Store(spark, tmp_path).mark("job") == "first"


def test_merge_replaces_rows_by_key_and_writes_single_parquet_directory(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.replace(NOTES, notes(spark, ("kept", 0), ("a", 0), ("b", 0)))
    store.merge(NOTES, notes(spark, ("b", 1), ("b", 2)))
    for number in range(3):
        store.merge(NOTES, notes(spark, ("a", number)))
    assert read_notes(store) == [("a", 2), ("b", 1), ("b", 2), ("kept", 0)]
    assert sorted(
        map(tuple, spark.read.parquet(store.path_of(NOTES)).collect())
    ) == read_notes(store)


def test_latest_committed_batch_replaces_rows_by_key(spark, tmp_path):
    store = Store(spark, tmp_path)
    batches = [
        [("kept", 0), ("a", 0), ("b", 0)],
        [("b", 1), ("b", 2)],
        *([("a", number)] for number in range(10)),
    ]
    for batch_id, batch in enumerate(batches):
        outputs.write_batch(store, NOTES, batch_id, notes(spark, *batch))
    store.commit("stream")
    outputs.write_batch(store, NOTES, len(batches), notes(spark, ("a", -1)))
    reopened = Store(spark, tmp_path)
    assert sorted(outputs.read_latest_rows(reopened, NOTES).collect()) == [
        ("a", 9),
        ("b", 1),
        ("b", 2),
        ("kept", 0),
    ]
    outputs.write_batch(reopened, NOTES, len(batches), notes(spark, ("a", 10)))
    assert sorted(outputs.read_batches(reopened, NOTES, since=11).collect()) == [
        ("a", 9, 11),
        ("a", 10, 12),
    ]


@pytest.mark.parametrize("changes", [5, 20])
def test_committed_table_ignores_later_seed_changes(spark, tmp_path, changes):
    seed_dir = write_tables(
        tmp_path / "seed",
        lots=[rows.lot(str(index), deposit=index) for index in range(100)],
    )
    store = Store(spark, tmp_path / "store", seed_dir)
    store.merge(
        LOTS,
        store.read(LOTS)
        .filter(f"deposit < {changes}")
        .replace("Tanah", "Ruko", "title"),
    )
    store.commit("job")
    append_file(seed_dir, "lots", [rows.lot("later")])
    assert dict(
        read_table(spark, store.folder, LOTS).groupBy("title").count().collect()
    ) == {
        "Ruko": changes,
        "Tanah": 100 - changes,
    }


def test_store_falls_back_to_seed_without_modifying_it(spark, tmp_path):
    seed_dir = write_tables(tmp_path / "seed", lots=[rows.lot("a")])
    seed_files = sorted((tmp_path / "seed").rglob("*"))
    store = Store(spark, tmp_path / "store", seed_dir)
    store.replace(
        GEOCODE_LEDGER, spark.sql("SELECT '2026-06' AS usage_month, 5 AS used")
    )
    store.commit("job")
    assert (
        read_table(spark, store.folder, LOTS).count()
        == read_table(spark, store.folder, GEOCODE_LEDGER).count()
        == 1
    )
    assert sorted((tmp_path / "seed").rglob("*")) == seed_files


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    (path,) = workspace.stage(spark.range(1, numPartitions=1), "one").inputFiles()
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in path


def test_scratch_scope_deletes_only_its_own_temporary_tables(spark):
    source_df = spark.range(1, numPartitions=1)
    outer_df = workspace.stage(source_df, "before")
    with workspace.scratch(spark) as retain:
        inner_df = workspace.stage(source_df, "inside")
        retained_df = retain(inner_df, "kept")
    assert [
        HadoopFileSystem(spark).exists(df.inputFiles()[0])
        for df in (outer_df, inner_df, retained_df)
    ] == [True, False, True]


def test_repartition_is_skipped_when_scan_already_splits_file(spark, sample_dir):
    lots = read_table(spark, sample_dir, LOTS)
    assert workspace.spread(lots) is not lots
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert workspace.spread(lots) is lots


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
