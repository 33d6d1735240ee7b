"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the cluster's Hadoop configuration with session overrides applied."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self.path = self._jvm.org.apache.hadoop.fs.Path
        self.hadoop = self.path(location).getFileSystem(get_hadoop_conf(spark))

    def exists(self, location: str) -> bool:
        return self.hadoop.exists(self.path(location))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self.hadoop.listStatus(self.path(directory))
        )
        if not entries:
            return []
        # Fetch all paths as one string, '{dir/a,dir/b}', to avoid several JVM round trips per entry.
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(entries)
        names = f",{joined_paths[1:-1]}".split(
            f",{entries[0].getParent().toString()}/"
        )[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        if not self.hadoop.mkdirs(self.path(directory)):
            raise OSError(f"could not create {directory}")

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, raising FileExistsError if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self.hadoop.rename(self.path(source), self.path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, location: str) -> str:
        stream = self.hadoop.open(self.path(location))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{location.rpartition('/')[0]}/_{generate_unique_name()}"
        stream = self.hadoop.create(self.path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, location)
