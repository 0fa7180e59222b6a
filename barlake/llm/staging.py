"""Checkpoint the steps of a long job so that their results survive executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from barlake.session import releasing_shuffles
from barlake.sources.folders import create_marker, exists, list_folder
from barlake.sources.scratch import materialize, working_folder
from barlake.sources.tables import publish

MaterializeFn = Callable[[DataFrame, str], DataFrame]


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows to shared storage and let Spark clean up the upstream shuffle files.

    Those files are no longer needed once the rows are written, so a job only needs enough local
    disk for its largest step rather than for all steps combined.
    """
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, label)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like ``stage`` whose output is deleted when the context exits."""
    stage_ids = count()
    with working_folder(spark, "stages") as folder:

        def store(rows: DataFrame, label: str) -> DataFrame:
            with releasing_shuffles(spark):
                return publish(rows, f"{folder}/{next(stage_ids)}-{label}")

        yield store


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    store: MaterializeFn = stage,
) -> DataFrame:
    """Materialize an aggregate and join on its grouping keys, so hot keys are split across tasks.

    Adaptive query execution splits a skewed join only between two plain shuffles, not when one
    side comes directly from an aggregation. A small materialized summary can also be broadcast.
    """
    return rows.join(store(summary, "summary"), list(join_keys), how)


@dataclass(frozen=True)
class WaveRunner:
    """Runs a step in sequential batches of keys (waves), each shuffling about ``max_bytes``."""

    max_bytes: int

    def run(self, step: Callable[[int, int], DataFrame], n_bytes: int) -> DataFrame:
        """Run ``step(wave, n_waves)`` for each wave and union the results.

        ``step`` must materialize its output so that its shuffle files can be released.
        """
        n_waves = max(ceil(n_bytes / self.max_bytes), 1)
        return reduce(DataFrame.union, [step(wave, n_waves) for wave in range(n_waves)])


class ResumableSteps:
    """Checkpoints a job's steps in subfolders of ``folder`` so they survive application restarts.

    Runs are numbered, and each writes a marker for every step it completes. ``resume`` continues
    the latest run, so stale output from an earlier run is never mistaken for a completed step.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = False):
        self.spark, self.folder = spark, folder
        self.results: dict[str, DataFrame] = {}
        run_id = max(map(int, list_folder(spark, f"{folder}/runs")), default=0)
        if not (resume and run_id):
            run_id += 1
            create_marker(spark, f"{folder}/runs/{run_id}/started")
        self._markers = f"{folder}/runs/{run_id}/finished"

    def store(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's checkpoint, calling ``compute`` unless this run already completed it."""
        path = f"{self.folder}/{name}"
        marker = f"{self._markers}/{name}"
        if exists(self.spark, marker):
            self.results[name] = self.spark.read.parquet(path)
        else:
            with releasing_shuffles(self.spark):
                self.results[name] = publish(compute(), path)
            create_marker(self.spark, marker)
        return self.results[name]
