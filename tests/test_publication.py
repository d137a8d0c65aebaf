"""Tests that a complete edition stays readable wherever publishing is interrupted, even with non-atomic renames."""

import shutil
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from lotatlas.cli import main
from lotatlas.plans.store.editions import list_editions, restore_edition
from lotatlas.plans.store.ingest import export_snapshot, publish_map_changes
from lotatlas.sources.files import HadoopFileSystem
from lotatlas.sources.publication import IncompleteExportError, Publication
from lotatlas.sources.snapshot import open_snapshot, write_snapshot
from lotatlas.sources.store import Store, read_table
from lotatlas.sources.tables import CATALOG_LOTS, GEOCODE_LEDGER, LOT_DETAILS
from tests import rows
from tests.support import Stopped, stopping, read_stored_rows, write_tables

PART_FILES = [
    f"{table}/part-{number}" for table in ("first", "second") for number in range(2)
]


def patch_non_atomic_rename(after_each_step, deletes_last):
    """Patch rename to copy and delete one file at a time, as on an object store."""

    def rename(_, source, target):
        paths = sorted(
            path for path in [Path(source), *Path(source).rglob("*")] if path.is_file()
        )
        steps = [(path, is_copy) for path in paths for is_copy in (True, False)]
        for path, is_copy in sorted(
            steps, key=lambda step: deletes_last and not step[1]
        ):
            if not is_copy:
                path.unlink()
            elif path.suffix != ".crc":
                target_path = Path(target, path.relative_to(source))
                target_path.parent.mkdir(parents=True, exist_ok=True)
                shutil.copyfile(path, target_path)
            after_each_step()
        shutil.rmtree(source, ignore_errors=True)

    return patch.object(HadoopFileSystem, "rename", rename)


def patch_rename_failure(fail_on_call):
    original_rename = HadoopFileSystem.rename
    call_counter = count(1)

    def failing_rename(*args):
        if next(call_counter) == fail_on_call:
            raise Stopped
        original_rename(*args)

    return patch.object(HadoopFileSystem, "rename", failing_rename)


def publish(publication, content):
    """Publish two tables whose dummy part files all contain `content`."""
    edition_dir = publication.new_home()
    for part in PART_FILES:
        Path(edition_dir, part).parent.mkdir(parents=True, exist_ok=True)
        Path(edition_dir, part).write_text(content)
    return publication.install(
        publication.seal(edition_dir, {"first": None, "second": None})
    )


def read_folder_contents(folder):
    (content,) = {Path(folder, part).read_text() for part in PART_FILES}
    return content


@pytest.mark.parametrize("deletes_last", [False, True])
@pytest.mark.parametrize("restart", ["recover", "publish again"])
def test_failure_at_any_file_leaves_complete_edition_without_data_loss(
    spark, tmp_path, deletes_last, restart
):
    for failure_step in count(1):
        publication, step_counter = Publication(
            spark, tmp_path / str(failure_step)
        ), count(1)
        old_edition = publish(publication, "old")

        def inject_failure():
            if next(step_counter) == failure_step:
                raise Stopped

        try:
            with patch_non_atomic_rename(inject_failure, deletes_last):
                publish(publication, "new")
            break
        except Stopped:
            assert read_folder_contents(publication.current().place) in ("old", "new")
        new_edition = (
            publication.recover()
            if restart == "recover"
            else publish(publication, "new")
        )
        assert (
            new_edition == publication.current()
            and read_folder_contents(publication.folder) == "new"
        )
        assert read_folder_contents(publication.named(old_edition.name).place) == "old"
    assert failure_step > 4 * len(PART_FILES)


@pytest.fixture
def sizes(tmp_path):
    """Return data directories keyed by the number of lots and details they contain."""

    def write_dataset(size):
        lot_ids = list(map(str, range(size)))
        tables = {
            "lots": list(map(rows.lot, lot_ids)),
            "lot_details": list(map(rows.detail, lot_ids, lot_ids)),
        }
        return write_tables(tmp_path / f"data-{size}", **tables)

    return {size: write_dataset(size) for size in (10, 20)}


def counts(spark, export_dir):
    return [df.count() for df in open_snapshot(spark, export_dir)]


def test_failure_between_renames_leaves_readable_export(spark, tmp_path, sizes):
    export_dir = str(tmp_path / "map")
    export_snapshot(spark, sizes[10], export_dir)
    with patch_rename_failure(2), pytest.raises(Stopped):
        export_snapshot(spark, sizes[20], export_dir)
    assert not Path(export_dir).exists()
    assert (
        counts(spark, export_dir) == [20, 20]
        and read_table(spark, export_dir, LOT_DETAILS).count() == 20
    )
    main(["recover", "--data", export_dir])
    assert (
        len(read_stored_rows(export_dir, "lots"))
        == len(read_stored_rows(export_dir, "lot_details"))
        == 20
    )


def test_partially_copied_export_is_not_read_as_empty_details(spark, tmp_path, sizes):
    export_dir = tmp_path / "map"
    for data_dir in sizes.values():
        export_snapshot(spark, data_dir, str(export_dir))
    shutil.copytree(export_dir / "lots.parquet", tmp_path / "copy" / "lots.parquet")
    with pytest.raises(IncompleteExportError):
        open_snapshot(spark, str(tmp_path / "copy"))
    next(export_dir.glob("lot_details.parquet/part-*")).unlink()
    assert counts(spark, str(export_dir)) == [10, 10]


def test_export_without_manifest_can_be_read_and_replaced(spark, tmp_path, sizes):
    export_dir = tmp_path / "map"
    shutil.copytree(f"{sizes[10]}/lots.parquet", export_dir / "lots.parquet")
    assert Publication(spark, export_dir).recover() is None and counts(
        spark, str(export_dir)
    ) == [10, 0]
    export_snapshot(spark, sizes[20], str(export_dir))
    (backup_dir,) = tmp_path.glob("map.editions/set-aside-*")
    assert (counts(spark, str(export_dir)), counts(spark, str(backup_dir))) == (
        [20, 20],
        [10, 0],
    )


def test_interrupted_refresh_is_idempotent_and_counts_geocode_usage_once(
    spark, tmp_path
):
    addresses = {"same": "here", "moved": "there", "lost": "nowhere", "new": "there"}
    details = [
        rows.detail(
            f"d-{name}", name, [rows.asset("here")], latitude=1.0, longitude=1.0
        )
        for name in addresses
    ]
    data_dir = write_tables(
        tmp_path / "data",
        lots=[rows.lot(name, status="") for name in list(addresses)[:3]],
        lot_details=details[:3],
        catalog_runs=[rows.catalog_run(1)],
        catalog_responses=[
            rows.catalog_page(
                1, 1, 1, [rows.record("new"), rows.record("moved", nilaiLimit="900")]
            )
        ],
        detail_responses=[
            rows.detail_response(i, rows.document(*pair))
            for i, pair in enumerate(addresses.items())
        ],
        geocode_responses=[
            rows.geocode_response(1, "here", (1, 1)),
            rows.geocode_response(2, "there", (2, 1)),
        ],
    )
    store_dir = str(tmp_path / "store")
    export_dir = str(tmp_path / "map")
    failures = (
        (stopping(before_commit=2), 3),
        (patch_rename_failure(2), 4),
        (stopping(after_commit=1), 4),
    )
    for failure, expected_count in failures:
        with failure, pytest.raises(Stopped):
            publish_map_changes(spark, data_dir, store_dir, export_dir)
        assert counts(spark, export_dir) == [expected_count, expected_count]
    for _ in range(2):
        changes = publish_map_changes(spark, data_dir, store_dir, export_dir)
        assert sorted(
            changes.select("lot_id", "change", "changed_columns", "lat").collect()
        ) == [
            ("lost", "removed", "", 1),
            ("moved", "changed", "reserve_price,address,lat", 2),
            ("new", "added", "", 2),
        ]
    assert Store(spark, store_dir).read(GEOCODE_LEDGER).collect() == [("2026-06", 3)]
    assert len(read_stored_rows(export_dir, "catalog_lots")) == 4


def test_interrupted_restore_is_idempotent_and_survives_recovery(
    spark, tmp_path, capsys
):
    export_dir = str(tmp_path / "map")
    edition_names = []
    assert list_editions(spark, export_dir).isEmpty()
    for latitudes in (
        {"same": 1.0, "moved": 2.0, "lost": 3.0},
        {"same": 1.0, "moved": 8.0, "new": 9.0},
    ):
        details = [
            rows.detail(lot_id, lot_id, latitude=lat, longitude=0.0)
            for lot_id, lat in latitudes.items()
        ]
        data_dir = write_tables(
            tmp_path / f"data-{len(edition_names)}",
            lots=list(map(rows.lot, latitudes)),
            lot_details=details,
        )
        edition_names.append(
            write_snapshot(
                *open_snapshot(spark, data_dir), export_dir, CATALOG_LOTS
            ).name
        )
    with pytest.raises(IncompleteExportError):
        restore_edition(spark, export_dir, "unknown")
    assert restore_edition(spark, export_dir, edition_names[1]).isEmpty()

    with patch_rename_failure(2), pytest.raises(Stopped):
        restore_edition(spark, export_dir, edition_names[0])
    assert counts(spark, export_dir) == [3, 3]
    changes = restore_edition(spark, export_dir, edition_names[0]).select(
        "lot_id", "change", "lat"
    )
    assert sorted(changes.collect()) == [
        ("lost", "added", 3),
        ("moved", "changed", 2),
        ("new", "removed", 9),
    ]
    main(["restore", "--data", export_dir, "--edition", edition_names[0]])
    assert "removed" in capsys.readouterr().out
    main(["recover", "--data", export_dir])
    assert sorted(
        row["lot_id"] for row in read_stored_rows(export_dir, "catalog_lots")
    ) == ["lost", "moved", "same"]

    next(
        tmp_path.glob(f"map.editions/{edition_names[1]}/lot_details.parquet/part-*")
    ).unlink()
    editions_df = (
        list_editions(spark, export_dir)
        .orderBy("edition")
        .select("is_published", "is_whole", "restores")
    )
    assert editions_df.collect() == [
        (False, True, None),
        (False, False, None),
        (True, True, edition_names[0]),
    ]
    main(["editions", "--data", export_dir])
    assert edition_names[1] in capsys.readouterr().out
