"""Versioned publishing of a folder of tables, keeping one complete edition (version) readable at all times.

An edition is written to its version folder, `<folder>.editions/<name>`, and committed with a manifest that moves with
it. Publishing moves the live edition back to its version folder, then moves the new one in. On an object store a move
copies file by file, so an interruption can leave it incomplete. Only one edition moves at a time, so the other stays
complete, and the manifest identifies which. Readers that open the tables directly by path ignore the manifest.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import islice

from pyspark.sql import SparkSession

from lotatlas.sources.files import HadoopFileSystem

_MANIFEST_FILE = "_edition.json"


class IncompleteExportError(OSError):
    """Raised when an export is missing files and there is no complete edition to fall back to."""


@dataclass(frozen=True)
class Edition:
    """An edition's manifest and its location (`place`). `tables` holds `files`, `bytes` and `buckets` per table folder."""

    name: str
    tables: dict[str, dict]
    place: str
    notes: dict[str, str] = field(default_factory=dict)


class Publication:
    """Manages the editions of a published `folder`. Assumes a single writer and never deletes editions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = str(folder).rstrip("/")
        self._homes = f"{self.folder}.editions"
        self._files = HadoopFileSystem(spark)

    def new_home(self) -> str:
        """Return the version folder to write the next edition's tables to."""
        live = self._edition_at(self.folder)
        names = [*self._home_names(), live.name if live else "0"]
        return (
            f"{self._homes}/{int(max(names).split('-')[0]) + 1:09d}-{uuid.uuid4().hex}"
        )

    def seal(
        self, version_folder: str, buckets: Mapping[str, int | None], **notes: str
    ) -> Edition:
        """Commit a folder from `new_home` by writing its manifest with any `notes`. `buckets` needs an entry per table."""
        tables = {
            table: {**self._measure(f"{version_folder}/{table}"), "buckets": count}
            for table, count in buckets.items()
        }
        manifest = {
            "name": version_folder.rsplit("/", 1)[1],
            "tables": tables,
            "notes": notes,
        }
        self._files.publish_text(
            f"{version_folder}/{next(iter(tables))}/{_MANIFEST_FILE}",
            json.dumps(manifest, indent=1),
        )
        return Edition(**manifest, place=version_folder)

    def install(self, edition: Edition) -> Edition:
        """Move a complete `edition` from its version folder into the published folder."""
        self._vacate()
        self._files.move(edition.place, self.folder)
        return replace(edition, place=self.folder)

    def current(self) -> Edition | None:
        """Return the published edition if it is complete, else the latest complete one, or None if there are no editions."""
        has_editions = False
        for edition in self._editions():
            if self._is_whole(edition):
                if edition.place != self.folder:
                    logging.getLogger(__name__).warning(
                        "%s stands in for %s.", edition.place, self.folder
                    )
                return edition
            has_editions = True
        if has_editions:
            raise IncompleteExportError(
                f"Neither {self.folder} nor {self._homes} holds a whole export."
            )
        return None

    def history(self) -> list[tuple[Edition, bool]]:
        """Return (edition, is_complete) for every retained edition, starting with the published one."""
        return [(edition, self._is_whole(edition)) for edition in self._editions()]

    def named(self, name: str) -> Edition:
        """Return the edition with the given name, whether published or superseded."""
        for edition in map(self._edition_at, (self.folder, f"{self._homes}/{name}")):
            if edition and edition.name == name and self._is_whole(edition):
                return edition
        raise IncompleteExportError(
            f"The edition {name} of {self.folder} is gone or incomplete."
        )

    def recover(self) -> Edition | None:
        """Finish an interrupted publish so the latest complete edition is live. Return None if there are no editions."""
        candidates = list(islice(self._editions(), 2))
        if not candidates:
            return None
        latest = max(candidates, key=lambda edition: edition.name)
        if latest.place == self.folder and self._is_whole(latest):
            return latest
        self._vacate()
        return self.install(self.current())

    def _vacate(self) -> None:
        """Move the published files back to their version folder, merging with any left there by an interrupted move."""
        if not self._files.exists(self.folder):
            return
        incomplete_editions = (
            edition for edition in self._editions() if not self._is_whole(edition)
        )
        if outgoing_edition := self._edition_at(self.folder) or next(
            incomplete_editions, None
        ):
            self._files.move(self.folder, f"{self._homes}/{outgoing_edition.name}")
        if self._files.exists(self.folder):
            self._files.move(self.folder, f"{self._homes}/set-aside-{uuid.uuid4().hex}")

    def _home_names(self) -> list[str]:
        return sorted(
            (name for name in self._files.names_in(self._homes) if name[0].isdigit()),
            reverse=True,
        )

    def _editions(self) -> Iterator[Edition]:
        """Yield the published edition, then those in version folders from newest to oldest."""
        locations = [
            self.folder,
            *(f"{self._homes}/{name}" for name in self._home_names()),
        ]
        return filter(None, map(self._edition_at, locations))

    def _edition_at(self, location: str) -> Edition | None:
        manifest_path = self._files.last_match(f"{location}/*/{_MANIFEST_FILE}")
        return (
            Edition(**json.loads(self._files.read_text(manifest_path)), place=location)
            if manifest_path
            else None
        )

    def _measure(self, table_folder: str) -> dict[str, int]:
        file_count = self._files.count_matches(f"{table_folder}/part-*")
        return {
            "files": file_count,
            "bytes": file_count and self._files.bytes_in(table_folder),
        }

    def _is_whole(self, edition: Edition) -> bool:
        table_stats = (
            (self._measure(f"{edition.place}/{table}"), expected)
            for table, expected in edition.tables.items()
        )
        return all(
            actual["files"] == expected["files"]
            and actual["bytes"] >= expected["bytes"]
            for actual, expected in table_stats
        )
