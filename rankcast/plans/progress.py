"""Checkpoint completed stages so that an interrupted run can resume."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession

from rankcast.sources.files import StoragePath

_STARTED, _COMPLETE = "started", "complete"


class RunCheckpoint:
    """Resume the last run in ``folder`` if incomplete with the same inputs, or start a new one.

    Each stage writes its output to ``<folder>/<stage>`` and then creates an empty marker file.
    """

    def __init__(self, spark: SparkSession, folder: str, fingerprints: Iterable[str]):
        self._spark, self._folder = spark, folder
        digest = hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()[:16]
        markers = [
            name.split(".")
            for name in StoragePath(spark, f"{folder}/_progress").names()
        ]
        run_number = max((int(run) for run, _, _ in markers), default=0)
        self._finished = {
            stage
            for run, run_digest, stage in markers
            if int(run) == run_number and run_digest == digest
        }
        if not self._finished or _COMPLETE in self._finished:
            run_number, self._finished = run_number + 1, set()
        self._run = f"{run_number:06d}.{digest}"
        self.finish(_STARTED)

    def path(self, stage: str) -> str:
        return f"{self._folder}/{stage}"

    def is_due(self, stage: str) -> bool:
        return stage not in self._finished

    def finish(self, stage: str) -> None:
        StoragePath(
            self._spark, f"{self._folder}/_progress/{self._run}.{stage}"
        ).touch()
        self._finished.add(stage)

    def complete(self) -> None:
        """Mark the run complete; the next run starts from scratch and overwrites all outputs."""
        self.finish(_COMPLETE)
