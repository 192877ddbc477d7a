"""Replace a directory with a staged version without relying on atomic renames.

Object stores rename by copying one file at a time and can fail partway through. The steps of a
switch are therefore ordered so that the directory has markers only while it holds a full version:

1. Write the new version's manifest next to the staging directory, as ``NAME.retiring``.
2. Move the directory's markers, and then its data files, out to ``_superseded``.
3. Rename the manifest to ``NAME.installing`` and move the staged files in.
4. Check their count and size against the manifest, then move it in as the commit marker.

The manifest's name records the progress of an interrupted switch, and every step is idempotent, so
the next writer can resume it. Nothing is deleted. On file systems where a move is a copy, files are
moved by executor tasks rather than the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import SparkSession

from pricepanel.runtime import cpu_bound_task_count
from pricepanel.sources.listing import find_files
from pricepanel.sources.storage import Location, task_file_system

# Session config key: comma-separated URI schemes whose files are moved by executor tasks.
COPYING_SCHEMES_SETTING = "spark.pricepanel.copyingSchemes"
_COPYING_SCHEMES = "s3,s3a,s3n,gs"

# This library's commit marker and the success marker other tools wait for. Readers ignore both.
_MARK, _SUCCESS = "_edition.json", "_SUCCESS"


class VersionSwitcher:
    """Swaps new versions into the directory at ``path``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folder = Location(spark, path)
        self._name, self._parent = self.folder.name(), self.folder.parent()
        self._drafts = self._parent / "_drafts"
        self._retiring = self._drafts / f"{self._name}.retiring"
        self._installing = self._drafts / f"{self._name}.installing"

    def mark(self) -> dict[str, Any]:
        """Return the commit marker's manifest, or an empty dict if no version is committed."""
        marker = self.folder / _MARK
        return marker.read_json() if marker.exists() else {}

    def is_whole(self) -> bool:
        """Return whether a commit marker exists and matches the data files' count and size."""
        marker_stats = [(self.folder / name).extent() for name in (_MARK, _SUCCESS)]
        data_stats = [
            total - sum(counts)
            for total, *counts in zip(self.folder.extent(), *marker_stats)
        ]
        return data_stats == self.mark().get("extent")

    def is_open(self) -> bool:
        """Return whether a switch has started but not completed."""
        return self._retiring.exists() or self._installing.exists()

    def draft(self, edition: str) -> Location:
        """Return the staging directory for a version's new files."""
        return self._drafts / f"{self._name}-{edition}"

    def commit(self, edition: str, kept: list[str], **notes: Any) -> None:
        """Swap in the files staged for ``edition``, retaining only existing entries in ``kept``."""
        locations = [self.draft(edition), *(self.folder / name for name in kept)]
        file_stats = [sum(counts) for counts in zip(*map(Location.extent, locations))]
        manifest = {"edition": edition, "kept": kept, "extent": file_stats, **notes}
        manifest_path = self._retiring if self.folder.exists() else self._installing
        self._drafts.add_json(manifest_path.name(), manifest)
        self.finish()

    def finish(self) -> None:
        """Complete any pending switch.

        If files have gone missing, quarantine the rest and raise, leaving no table at the path.
        """
        if self._retiring.exists():
            if not self._installing.exists():
                self._retire(self._retiring.read_json())
            self._move(self._retiring, self._installing)
        if self._installing.exists():
            if not (self.folder / _SUCCESS).exists():
                self._install(self._installing.read_json())
            self._move(self._installing, self.folder / _MARK)

    def _retire(self, manifest: dict[str, Any]) -> None:
        for marker in (_MARK, _SUCCESS):
            self._move(self.folder / marker, self.folder / "_retired" / marker)
        archive_dir = (
            self._parent / "_superseded" / f"{self._name}-until-{manifest['edition']}"
        )
        if not manifest["kept"]:
            self._move(self.folder, archive_dir)
        for name in set(self.folder.names()) - set(manifest["kept"]):
            self._move(self.folder / name, archive_dir / name)

    def _install(self, manifest: dict[str, Any]) -> None:
        self._move(self.draft(manifest["edition"]), self.folder)
        if (actual_stats := self.folder.extent()) != manifest["extent"]:
            quarantine_dir = self._spare()
            self._move(self.folder, quarantine_dir)
            self._move(self._installing, quarantine_dir / "_record.json")
            raise OSError(
                f"{quarantine_dir.uri()} has {actual_stats} files and bytes, not {manifest['extent']}"
            )
        (self.folder / _SUCCESS).touch()

    def _move(self, source: Location, target: Location) -> None:
        """Move whatever remains at ``source`` to ``target``. Safe to retry after a partial move."""
        if not source.exists():
            return
        if source.is_folder():
            schemes = self._spark.conf.get(COPYING_SCHEMES_SETTING, _COPYING_SCHEMES)
            if source.uri().partition(":")[0] in schemes.split(","):
                _move_files_distributed(self._spark, source.uri(), target.uri())
        self._merge(source, target)

    def _merge(self, source: Location, target: Location) -> None:
        if not target.exists():
            source.move_to(target)
            return
        for name in source.names() if source.is_folder() else []:
            self._merge(source / name, target / name)
        # Anything left is an empty directory or a file that was already copied to the target.
        if source.exists():
            source.move_to(self._spare())

    def _spare(self) -> Location:
        return self._drafts / f"{self._name}-left-{uuid.uuid4().hex}"


def _move_files_distributed(spark: SparkSession, source: str, target: str) -> None:
    """Move files from ``source`` that are not yet under ``target``. Tasks are safe to retry."""

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        created_dirs = set()
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                fs, source_path = task_file_system(f"{source}/{name}")
                _, target_path = task_file_system(f"{target}/{name}")
                if (parent_dir := target_path.rpartition("/")[0]) not in created_dirs:
                    fs.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                if fs.get_file_info(target_path).type == FileType.NotFound:
                    fs.move(source_path, target_path)
            yield batch

    files_df = find_files(spark, source).select("file_name")
    moves_df = files_df.repartition(
        cpu_bound_task_count(spark), "file_name"
    ).mapInArrow(move_files, files_df.schema)
    moves_df.write.format("noop").mode("append").save()
