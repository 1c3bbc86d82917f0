"""File system operations that Spark's readers and writers don't provide.

These use the session's Hadoop configuration, so they work on any storage Spark can access.
"""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Paths generated in this run. Only these may be deleted.
_generated_paths: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_subdirectories(
    spark: SparkSession, root: str, pattern: str
) -> list[tuple[str, str]]:
    """Return ``(directory, name)`` for each match of ``pattern`` in a subdirectory of ``root``."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(root)}/*/{pattern}"
    )
    paths = [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
    return [tuple(path.split("/")[-2:]) for path in paths]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def matching(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching a glob pattern to its modification time in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return {
        status.getPath().toString(): status.getModificationTime() for status in statuses
    }


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def generate_unique_path(parent: str, prefix: str, suffix: str = "") -> str:
    """Generate a path under ``parent`` with a random name to avoid collisions."""
    path = f"{parent}/{prefix}-{uuid4().hex}{suffix}"
    _generated_paths.add(path)
    return path


def remove_generated_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory whose path came from :func:`generate_unique_path` in this run.

    Raises ``PermissionError`` for any other path.
    """
    if path not in _generated_paths:
        raise PermissionError(f"{path} was not made by this run.")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _generated_paths.remove(path)


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a directory under ``parent`` that is deleted when the application exits."""
    path = generate_unique_path(qualify_path(spark, parent), prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
