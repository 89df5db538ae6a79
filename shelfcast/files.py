"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass Hadoop's local checksum files, which are not updated atomically with the data files.
    is_local = fs.getClass().getSimpleName() in (
        "LocalFileSystem",
        "ProxyLocalFileSystem",
    )
    return fs.getRawFileSystem() if is_local else fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def uri_to_glob_pattern(uri: str) -> str:
    """Convert a percent-encoded URI to an escaped glob pattern that matches only that file."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs of the files and directories that match ``pattern``."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def concatenate(
    spark: SparkSession, header: str, sources: Iterable[str], target: str
) -> None:
    """Write ``header`` to a new file, then stream the contents of all ``sources`` into it."""
    target_fs, target_path = _locate(spark, target)
    with closing(target_fs.create(target_path, False)) as output_stream:
        output_stream.write(header.encode())
        for source in sources:
            source_fs, source_path = _locate(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Cannot rename {source} to {target}.")


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``, deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "shelfcast"):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._location = _locate(spark, self.path)[1]
        # deleteOnExit runs on close, and only Hadoop's cached FileSystem is closed at shutdown.
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
