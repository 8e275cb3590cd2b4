"""Utilities for directory listings and small control files on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Commit marker for a directory. Spark's own ``_SUCCESS`` cannot be relied on because a cluster may disable it.
FINISHED_MARKER = "_FINISHED"

# Archive directory for replaced outputs. Spark's readers skip it because of the leading underscore.
REPLACED_FOLDER = "_replaced"

_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_(?!metadata|common_metadata)[^=]*", re.DOTALL)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def _glob(spark: SparkSession, directory: str, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def list_matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths in a directory that match a glob pattern, or an empty list if the directory does not exist."""
    return [status.getPath().toString() for status in _glob(spark, directory, pattern)]


def list_hidden_entries(
    spark: SparkSession, directory: str
) -> tuple[list[str], list[str]]:
    """Recursively list the directories and files whose names Spark treats as hidden."""
    hidden_dirs = []
    hidden_files = []
    glob_prefix = ""
    while len(_glob(spark, directory, f"{glob_prefix}*")):
        for status in _glob(spark, directory, f"{glob_prefix}[_.]*"):
            if _HIDDEN_NAME_PATTERN.fullmatch(status.getPath().getName()):
                (hidden_dirs if status.isDirectory() else hidden_files).append(
                    status.getPath().toString()
                )
        glob_prefix += "*/"
    return hidden_dirs, hidden_files


def has_extension(spark: SparkSession, path: str, extension: str) -> bool:
    """Return whether the path, or a file directly inside it, has the extension."""
    return (
        path.rstrip("/").endswith(extension)
        or len(_glob(spark, path, f"*{extension}")) > 0
    )


def has_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or contains anything besides Spark part files, markers and hidden files."""
    return is_file(spark, path) or len(_glob(spark, path, "[!_.]*")) > len(
        _glob(spark, path, "part-*")
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def replacement(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty output location whose contents are available at ``path`` once the block succeeds.

    Nothing is deleted. Existing output stays readable until then, and is archived in a sibling ``_replaced`` directory.
    """
    if not len(_glob(spark, path, "*")):
        yield path
        return
    parent, _, name = qualify_path(spark, path).rpartition("/")
    archive_path = f"{parent}/{REPLACED_FOLDER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{archive_path}.draft"
    yield staging_path
    _move(spark, path, archive_path)
    _move(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
