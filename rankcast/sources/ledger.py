"""An append-only commit log that distinguishes committed writes from aborted ones."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from rankcast.sources.files import StoragePath


class CommitLog:
    """Track the committed versions in ``folder``. Assumes a single writer at a time.

    Each attempt writes under a unique name and creates a marker file with that name on success.
    Readers rely on the markers, so they never see partial output from an aborted attempt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._markers = f"{folder}/_finished"
        markers = StoragePath(spark, self._markers).names()
        self.names: dict[int, str] = {
            int(name.partition("_")[0]): name for name in markers
        }

    @property
    def last(self) -> int | None:
        """The latest committed version, or ``None`` if there are no commits."""
        return max(self.names, default=None)

    @contextmanager
    def attempt(self, version: int) -> Iterator[str]:
        """Yield a unique name to write under, and commit it if the block exits without an error."""
        name = f"{version:06d}_{uuid4().hex}"
        yield name
        StoragePath(self._spark, f"{self._markers}/{name}").touch()
        self.names[version] = name
