"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI on cluster storage. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        fs, path = self.resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding hidden ones that Spark ignores."""
        fs, path = self.resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        if not statuses:
            return []
        # Fetch the listing from the JVM as one string; a call per entry is slow for large listings.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        parent = paths[0].toString().rpartition("/")[0]
        names = f",{listing}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        """Return the content of a small file."""
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self.resolve()
        fs.mkdirs(path)

    def add_file(self, name: str, text: str = "") -> None:
        """Atomically create a small new file in this directory."""
        fs, temp_path = (self / f".{uuid.uuid4().hex}").resolve()
        _, target_path = (self / name).resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            fs.delete(temp_path, False)
            raise FileExistsError((self / name).path)

    def vacate(self, name: str) -> Location:
        """Archive any existing entry ``name`` in this directory and return the freed location.

        The entry is moved to the hidden ``_replaced`` subdirectory, which readers ignore. Retention
        of archived entries is up to the directory's owner.
        """
        if (self / name).exists():
            archive_id = (
                f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            )
            (self / name).move_to(self / "_replaced" / archive_id / name)
        return self / name

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield the path to write the output ``name`` to.

        Any existing version stays in place until the block succeeds, and is then archived by
        ``vacate``.
        """
        if not (self / name).exists():
            yield (self / name).path
            return
        temp_location = self / f"_draft-{uuid.uuid4().hex}"
        yield temp_location.path
        temp_location.move_to(self.vacate(name))

    def version(self) -> str:
        """Return a version string based on the file's size and modification time."""
        fs, path = self.resolve()
        status = fs.getFileStatus(path)
        return f"{status.getLen()} bytes, modified at {status.getModificationTime()}"

    def set_modified(self, epoch_millis: int) -> None:
        """Set the file's modification time, if the file system supports it."""
        fs, path = self.resolve()
        fs.setTimes(path, epoch_millis, -1)

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        (fs, source), (_, destination) = self.resolve(), target.resolve()
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"Can't move {self.path} to {target.path}.")


class OwnFolder:
    """A directory created by this run. The library never deletes any other directory."""

    def __init__(self, location: Location):
        self.location = location
        self._system, self._path = location.resolve()
        if self._system.exists(self._path):
            raise FileExistsError(location.path)
        self._system.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
