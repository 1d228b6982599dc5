"""A lightweight commit log for durable, atomically updated JSON state."""

import json
from typing import Any

from pyspark.sql import SparkSession

from daymark.sources import files


class CommitLog:
    """A folder of versioned JSON files, where the latest version holds the current ``state``.

    The state is read when the log is opened. Only one writer is supported at a time: a commit
    raises ``FileExistsError`` if another writer has committed in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.version = self._last_version()
        self.state: dict[str, Any] = (
            json.loads(files.read_text(spark, self._path(self.version)))
            if self.version
            else {}
        )

    def commit(self, **changes: Any) -> None:
        """Merge ``changes`` into the state and write it as the next version."""
        state = {**self.state, **changes}
        files.write_text(self._spark, self._path(self.version + 1), json.dumps(state))
        self.version += 1
        self.state = state

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list a potentially long log.
        """
        version, stride = 0, 1
        while stride:
            if files.exists(self._spark, self._path(version + stride)):
                version += stride
                stride *= 2
            else:
                stride //= 2
        return version


def open_table_log(spark: SparkSession, folder: str) -> CommitLog:
    """Open the commit log that tracks which files in ``folder`` belong to the table."""
    return CommitLog(spark, f"{folder}/_commits")
