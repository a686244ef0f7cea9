"""Basic file operations on any file system that Spark supports."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str, pattern: str = "[!_.]*") -> list[str]:
        """List the sorted names in a directory that match a glob pattern. The default skips files Spark ignores."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str = "[!_.]*") -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others from the JVM."""
        statuses = self._matches(directory, pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.create(self._path(path)).close()

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def _matches(self, directory: str, pattern: str) -> Sequence:
        escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory)
        return self._system.globStatus(self._path(f"{escaped_dir}/{pattern}")) or ()
