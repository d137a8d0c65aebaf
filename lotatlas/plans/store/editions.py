"""List the retained editions (snapshot versions) of an export and roll back to an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.operators.search import map_points, point_changes
from lotatlas.plans.results import log, build_metrics_df
from lotatlas.sources.publication import Publication
from lotatlas.sources.snapshot import ExportLayout, open_snapshot, write_snapshot
from lotatlas.sources.tables import CATALOG_LOTS, LOTS


def list_editions(spark: SparkSession, export_dir: str) -> DataFrame:
    """List each committed edition with its publication status, integrity, size and the edition it restores, if any."""
    publication = Publication(spark, export_dir)
    rows = [
        {
            "edition": edition.name,
            "is_published": edition.place == publication.folder,
            "is_whole": is_intact,
            "bytes": sum(table["bytes"] for table in edition.tables.values()),
            "restores": edition.notes.get("restores"),
        }
        for edition, is_intact in publication.history()
    ]
    schema = "edition string, is_published boolean, is_whole boolean, bytes bigint, restores string"
    return build_metrics_df(spark, rows, schema)


def restore_edition(
    spark: SparkSession,
    export_dir: str,
    name: str,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Republish the tables of edition `name` and return the map points added, removed or changed.

    The rollback is written as a new edition, so it has the same guarantees as any other publish, and the replaced
    edition is retained but not reinstated by a later recovery. The new manifest records the restored and replaced
    editions, which makes the call idempotent: a retry, even after an interruption, writes no second copy and returns
    the same changes. The store is not modified.
    """
    publication = Publication(spark, export_dir)
    current = publication.recover()
    target = publication.named(name)
    if name not in (current.name, current.notes.get("restores")):
        lots_table = CATALOG_LOTS if CATALOG_LOTS.file_name in target.tables else LOTS
        metadata = {"restores": name, "replaces": current.name}
        current = write_snapshot(
            *open_snapshot(spark, target.place),
            publication.folder,
            lots_table,
            layout,
            **metadata,
        )
        log.info(
            "%s holds the tables of %s again, as the edition %s.",
            publication.folder,
            name,
            current.name,
        )
    replaced_name = current.name if current.name == name else current.notes["replaces"]
    snapshots = (
        open_snapshot(spark, publication.named(edition_name).place)
        for edition_name in (replaced_name, name)
    )
    return point_changes(*(map_points(*snapshot, "id") for snapshot in snapshots))
