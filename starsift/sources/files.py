"""File utilities for any file system that Spark supports (HDFS, object stores, local)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_COPY_BUFFER_BYTES = 1 << 20
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=")


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for ``folder``, which must be new or hold only Spark output.

    This prevents a mistyped path from deleting unrelated files.
    """
    entries = Files(df.sparkSession).sizes(folder)
    unexpected = [name for name in entries if not _SPARK_OUTPUT_PATTERN.match(name)]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, so it is not an earlier output"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


class Files:
    """A Hadoop FileSystem client that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._gateway.jvm.org.apache.hadoop

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves identically on every node."""
        return self._resolve(path)[1].toString()

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def sizes(self, folder: str) -> dict[str, int]:
        """Map non-hidden entry names to byte sizes, sorted by name; empty if ``folder`` is missing."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return {}
        entries = (
            (s.getPath().getName(), s.getLen()) for s in fs.listStatus(hadoop_path)
        )
        return {
            name: size
            for name, size in sorted(entries)
            if not name.startswith(("_", "."))
        }

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        with self.publishing(path) as stream:
            stream.write(text.encode())

    @contextmanager
    def publishing(self, path: str) -> Iterator[JavaObject]:
        """Yield an output stream whose content is atomically published to ``path`` on success.

        Data is written to a hidden temporary file in the same folder and then renamed to ``path``,
        so an interrupted write never leaves a partial file at the destination.
        """
        fs, target = self._resolve(path)
        if fs.isDirectory(target):
            raise IsADirectoryError(path)
        fs_package = self._hadoop.fs
        temp_path = fs_package.Path(
            target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.draft"
        )
        with closing(fs.create(temp_path, False)) as stream:
            yield stream
        options = self._gateway.new_array(fs_package.Options.Rename, 1)
        options[0] = fs_package.Options.Rename.OVERWRITE
        fs_package.FileContext.getFileContext(target.toUri(), self._conf).rename(
            temp_path, target, options
        )

    def copy_into(self, stream: JavaObject, path: str, skip_bytes: int = 0) -> None:
        """Append a file to an open output stream through a fixed-size buffer."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as source:
            source.seek(skip_bytes)
            self._hadoop.io.IOUtils.copyBytes(source, stream, _COPY_BUFFER_BYTES)

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, fs.makeQualified(hadoop_path)


class TempFolderManager(Files):
    """Allocates temporary folders under ``parent`` and deletes only the folders it owns."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark)
        self._parent = parent.rstrip("/")
        self._own: set[str] = set()

    def reserve(self) -> str:
        """Return a unique folder path and register it for cleanup."""
        folder = f"{self._parent}/{uuid.uuid4().hex}"
        self._own.add(folder)
        return folder

    def give_away(self, folder: str) -> None:
        """Release ownership of ``folder`` so that it is excluded from cleanup."""
        self._own.discard(folder)

    def delete(self, folder: str) -> None:
        """Delete ``folder`` if this manager owns it; otherwise do nothing."""
        if folder in self._own:
            self._own.remove(folder)
            fs, hadoop_path = self._resolve(folder)
            fs.delete(hadoop_path, True)

    def delete_all(self) -> None:
        for folder in list(self._own):
            self.delete(folder)
