"""File system access through Hadoop and Spark, supporting local, HDFS and cloud paths."""

from __future__ import annotations

from posixpath import splitext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Cap micro-batch input per core so that an interruption during a backlog loses little work.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
    # By default, Spark would skip a file that lands with a modification time over a week old.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


class StoragePath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified, encoded URI, in the format Spark reports for input files."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def change_endings(self, pattern: str, extension: str) -> None:
        """Change the extension of the files under this directory that match a glob."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        for status in self._fs.globStatus(hadoop_path(self._path, pattern)):
            src = status.getPath()
            if not self._fs.rename(
                src,
                hadoop_path(src.getParent(), splitext(src.getName())[0] + extension),
            ):
                raise OSError(f"Could not rename {src.toString()}.")

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()


class WorkFolder(StoragePath):
    """A newly created, uniquely named scratch directory: the only kind the library deletes."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
