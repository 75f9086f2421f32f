"""Commit log for atomic replacement of stored results.

A writer writes its files to a new directory, then adds a small versioned JSON manifest listing the
current directories. Readers use the latest version, so they never see a partial write, and a job
interrupted at any point leaves the previous state intact. Nothing is overwritten or deleted.
"""

import json
import time
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession

from flowsentry.storage.files import Files


class CommitLog:
    """Versioned manifests for one storage location. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self.files = Files(spark, location)

    def latest(self) -> int:
        """Return the latest commit version, or 0 if there are no commits.

        Versions are contiguous, so an exponential search finds it without listing all the commits
        of a long-running stream.
        """
        upper = 1
        while not self._is_free(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_free) - 1

    def state(self, version: int) -> dict:
        return json.loads(self.files.read_text(self._commit_path(version)))

    def add(self, version: int, manifest: dict) -> None:
        """Commit ``manifest``. Raises ``FileExistsError`` if another writer took ``version``."""
        self.files.create(self._commit_path(version), json.dumps(manifest).encode())

    def new_folder(self) -> str:
        """Return a unique, time-ordered path. It is relative, so the location can be moved."""
        return f"data/{time.time_ns()}-{uuid4().hex}"

    def folders(self) -> list[str]:
        """List all data directories, whether or not a commit references them."""
        return [f"data/{name}" for name in self.files.names(self.path("data"))]

    def path(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def _commit_path(self, version: int) -> str:
        return self.path(f"_commits/{version:012d}.json")

    def _is_free(self, version: int) -> bool:
        return not self.files.exists(self._commit_path(version))
