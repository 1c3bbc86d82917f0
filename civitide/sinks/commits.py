"""Atomic writes to plain directories using commit markers."""

import math
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from civitide import files

COMMIT_MARKER = "_COMMITTED"
OUTDATED_MARKER = "_OUTDATED"

# How long an outdated directory stays readable.
RETENTION_SECONDS = 6 * 3600.0


class Commit(NamedTuple):
    """A completed write: its sequence number, writer-supplied label and directory."""

    number: int
    label: str
    path: str


class CommitLog:
    """A log of numbered directories, each visible only once it contains :data:`COMMIT_MARKER`.

    Commits are immutable, so readers are isolated from writes. Only one writer at a time is
    supported. It deletes only outdated directories that it wrote itself, which keeps a long-running
    stream from filling the storage. Directories from earlier runs are only marked as outdated and
    left for the storage owner to clean up; see :func:`outdated_folders`.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_seconds: float = RETENTION_SECONDS
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.keep_seconds = keep_seconds
        # Directories created by this instance, mapped to their expiry times.
        self._made_here: dict[str, float] = {}
        self._marked: set[str] = set()
        self._sizes: dict[str, int] = {}

    def all(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = []
        for name, _ in files.glob_subdirectories(self.spark, self.root, COMMIT_MARKER):
            number, _, label = name.split("-", 2)
            commits.append(Commit(int(number), label, f"{self.root}/{name}"))
        return sorted(commits)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return max(self.all(), default=None)

    def latest_path(self) -> str:
        """Return the latest commit's directory, or raise FileNotFoundError if the log is empty."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been committed under {self.root}.")
        return latest.path

    def size_in_bytes(self, commit: Commit) -> int:
        """Return the total size of a commit's files, cached because commits are immutable."""
        if commit.path not in self._sizes:
            self._sizes[commit.path] = files.size_in_bytes(self.spark, commit.path)
        return self._sizes[commit.path]

    @contextmanager
    def write(self, label: str = "all") -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an error."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        path = files.generate_unique_path(self.root, f"{number:010d}", f"-{label}")
        yield path
        files.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        self._made_here[path] = math.inf

    def retire(self, outdated: Iterable[Commit]) -> None:
        """Mark commits as outdated and delete expired ones that this instance created.

        The ``keep_seconds`` retention period lets in-flight reads finish.
        """
        now = time.monotonic()
        paths = {commit.path for commit in outdated}
        for path in paths - self._marked:
            if not files.exists(self.spark, f"{path}/{OUTDATED_MARKER}"):
                files.touch(self.spark, f"{path}/{OUTDATED_MARKER}")
        self._marked = paths
        for path in self._made_here.keys() & paths:
            self._made_here[path] = min(self._made_here[path], now + self.keep_seconds)
        for path in [
            path for path, expires_at in self._made_here.items() if expires_at <= now
        ]:
            files.remove_generated_dir(self.spark, path)
            del self._made_here[path]
            self._sizes.pop(path, None)


def outdated_folders(
    spark: SparkSession, store: str, keep_seconds: float = RETENTION_SECONDS
) -> list[str]:
    """List the directories in a store that were marked outdated at least ``keep_seconds`` ago."""
    root = files.escape_glob(str(store).rstrip("/"))
    cutoff_ms = (time.time() - keep_seconds) * 1000
    markers = files.matching(spark, f"{root}/{{*,*/*,*/*/*}}/{OUTDATED_MARKER}")
    return sorted(
        path.rpartition("/")[0] for path, mtime in markers.items() if mtime <= cutoff_ms
    )
