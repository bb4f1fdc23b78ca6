"""Health snapshots of all markets on a timer, from the newest quote of each.

Silent markets stay in every snapshot with growing freshness, so a feed that stops is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpwatch.operators.features import snapshot_features
from perpwatch.schemas import FEATURE_COLUMNS, FEATURES_1M
from perpwatch.sources.sinks import read_written
from perpwatch.streaming import progress
from perpwatch.streaming.latest import read_latest
from perpwatch.streaming.timer import Timer, every


def start_snapshots(spark: SparkSession, latest_path: str, root: str, seconds: int = 60, **schedule) -> Timer:
    """Appends a snapshot to ``root`` every ``seconds``; see ``timer.every`` for ``schedule``.

    ``latest_path`` holds the newest quotes (``latest.start_latest_stream``). Without quotes nothing is written.
    """
    def snapshot(session: SparkSession, as_of, run: int) -> None:
        rows = snapshot_features(read_latest(session, latest_path), as_of)
        progress.write_batch_partition(rows, f"{root}/snapshots", run, ts="ts")

    return every(spark, seconds, snapshot, f"{root}/_checkpoint", **schedule)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/snapshots", FEATURES_1M).select(*FEATURE_COLUMNS)
