"""Folder operations and atomic writes on Hadoop-compatible file systems.

Output is written to a staging path and then renamed, so readers never see partial results. This
requires a file system with atomic folder renames, such as HDFS or a POSIX mount.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import urlparse

from pyspark.sql import SparkSession

STAGING = "_staging"
ARCHIVE_DIR_KEY = "spark.claimloom.archive.dir"
ARCHIVE_SUFFIX = "-superseded"

# Stored billing rows are mostly IDs and timestamps, which Snappy compresses poorly.
COMPRESSION = "zstd"

Location = str | os.PathLike


class Folder(os.PathLike):
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(self._path)
        self.path: str = self._path.toString()

    def __fspath__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def touch(self) -> None:
        """Create an empty marker file at this path unless it already exists."""
        self._files.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file at this path, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A folder created with a unique random name. The library deletes only folders of this type."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


@contextmanager
def creating(target: Folder) -> Iterator[Folder]:
    """Yield a staging path and, on success, rename it to `target`, which must not already exist."""
    with _staging(target) as staging:
        yield staging
        staging.rename_to(target)


@contextmanager
def replacing(target: Folder, archive: Location | None = None) -> Iterator[Folder]:
    """Yield a staging path that replaces `target` on success.

    A failed write leaves `target` unchanged. On success, the previous contents are moved to the
    archive folder (see `resolve_archive_folder`). Archive retention is left to the owner.
    """
    archive = (
        resolve_archive_folder(target.parent, archive) if target.exists() else None
    )
    with _staging(target) as staging:
        yield staging
        if archive is None:
            staging.rename_to(target)
            return
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        backup = archive / f"{target.name}-{timestamp}"
        target.rename_to(backup)
        try:
            staging.rename_to(target)
        except Exception:
            backup.rename_to(target)
            raise


def resolve_archive_folder(output: Folder, location: Location | None = None) -> Folder:
    """Resolve the archive folder for replaced results in `output`.

    The order of precedence is `location`, the `ARCHIVE_DIR_KEY` setting, then `<output>-superseded`.
    The archive must be outside `output` and on the same file system.
    """
    configured_location = location or output.spark.conf.get(ARCHIVE_DIR_KEY, None)
    archive = Folder(output.spark, configured_location or output.path + ARCHIVE_SUFFIX)
    is_inside_output = f"{archive.path}/".startswith(f"{output.path.rstrip('/')}/")
    if is_inside_output or urlparse(archive.path)[:2] != urlparse(output.path)[:2]:
        raise ValueError(
            f"name an archive outside {output.path}, on the same file system"
        )
    return archive


@contextmanager
def _staging(target: Folder) -> Iterator[Folder]:
    staging_root = ManagedFolder(target.parent, STAGING)
    try:
        yield staging_root / "draft"
    finally:
        staging_root.remove()
