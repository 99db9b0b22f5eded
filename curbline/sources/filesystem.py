"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and without a trailing slash."""
        return self._hadoop.makeQualified(self._path(path)).toString().rstrip("/")

    def uri(self, path: str) -> str:
        """Convert a qualified path to the URI format used by ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` for a missing directory."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def create_marker(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._hadoop.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._hadoop.create(self._path(path), True)) as file:
            file.write(text.encode())

    def read_bytes(self, path: str, last: int | None = None) -> bytes:
        """Read a small file in full, or only the ``last`` bytes of a file of any size."""
        with closing(self._hadoop.open(self._path(path))) as file:
            if last is not None:
                file.seek(
                    max(0, self._hadoop.getFileStatus(self._path(path)).getLen() - last)
                )
            return bytes(file.readAllBytes())

    def remove_own_folder(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created in this run."""
        self._hadoop.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory and delete it when the context exits."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove_own_folder(temp_dir)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_uris(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the percent-encoded ``uri`` of each non-hidden file. Spark parallelises large listings.

    A scan would skip zero-byte files, so the DataFrame is built directly from the file index, within the JVM.
    """
    input_files = read_binary_files(spark, paths)._jdf.inputFiles()
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        input_files
    )
    uris = spark._jsparkSession.createDataset(
        uri_seq, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the same files as ``file_uris`` as a list of decoded paths, for renaming them individually."""
    return [
        unquote(uri.replace(":///", ":/", 1))
        for uri in read_binary_files(spark, paths).inputFiles()
    ]


def read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load the paths recursively with Spark's ``binaryFile`` data source."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(literal_path, paths)))
    )


def split_path(path: str) -> list[str]:
    """Split an absolute path into segments, dropping the scheme and host."""
    return [
        segment
        for segment in re.sub(r"^[\w+.-]+:(//[^/]*)?", "", path).split("/")
        if segment
    ]
