"""File operations that DataFrame readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A directory on the cluster's file system, which may not exist yet.

    Each instance tracks the entries it creates and can delete only those.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        self._root = self._path_class(self.location)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here: set[str] = set()

    def _path(self, name: str):
        return self._path_class(self._root, name)

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(subdir):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subdir))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(self._io.readFullyToByteArray(stream)).decode()

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name for an entry that the caller is about to write."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made_here.add(name)
        return name

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Never overwrites an existing file."""
        temp_name = self.new_name("_draft")
        with closing(self._fs.create(self._path(temp_name))) as stream:
            stream.write(bytearray(text.encode()))
        self._publish(temp_name, name)

    def join_parts(self, parts_dir: str, name: str) -> None:
        """Merge the part files that the caller has just written to ``parts_dir`` into a single new file.

        File systems with native concat support, such as HDFS, copy no data. Others fall back to a streaming copy.
        """
        parts = [self._path(f"{parts_dir}/{part}") for part in self.names(parts_dir)]
        merged_name = f"{parts_dir}/_joined"
        try:
            self._concatenate(parts, merged_name)
        except (Py4JJavaError, PySparkException):
            self._stream_together(parts, merged_name)
        self._publish(merged_name, name)

    def _concatenate(self, parts: list, name: str) -> None:
        sources = self._gateway.new_array(self._path_class, len(parts))
        sources[:] = parts
        self._fs.create(self._path(name)).close()
        self._fs.concat(self._path(name), sources)

    def _stream_together(self, parts: list, name: str) -> None:
        with closing(self._fs.create(self._path(name))) as target:
            for part in parts:
                with closing(self._fs.open(part)) as source:
                    self._io.copyBytes(source, target, _COPY_BUFFER_BYTES)

    def _publish(self, temp_name: str, name: str) -> None:
        target = self._path(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(temp_name), target
        ):
            raise FileExistsError(f"{self.location}/{name} already exists")
        self._made_here.add(name)

    def discard_if_made_here(self, name: str) -> None:
        if name in self._made_here:
            self._fs.delete(self._path(name), True)
            self._made_here.remove(name)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"
