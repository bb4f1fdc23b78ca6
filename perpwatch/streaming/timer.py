"""Actions on a timer, which run whether or not data arrives."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perpwatch.functions.time import MICROS_PER_SECOND
from perpwatch.session import temporary_tables


@dataclass
class Timer:
    query: StreamingQuery
    finished: threading.Event

    def run_to_end(self, timeout_s: float = 300.0) -> None:
        """Waits for the last of a limited number of runs, then stops; raises what an action raised."""
        while not self.finished.wait(0.2) and self.query.isActive and timeout_s > 0:
            timeout_s -= 0.2
        self.query.stop()
        if self.query.exception() is not None:
            raise self.query.exception()
        if not self.finished.is_set():
            raise TimeoutError("the timer didn't reach its last run")


def every(spark: SparkSession, seconds: int, action: Callable[[SparkSession, Column, int], None], checkpoint: str,
          start_us: int | None = None, step_seconds: int | None = None, runs: int | None = None) -> Timer:
    """Calls ``action(spark, as_of, run)`` every ``seconds``, counting runs on over restarts.

    ``as_of`` is the time of the tick. To work through stored history, give ``start_us``: then it is that time plus
    ``step_seconds`` (default ``seconds``) for each run. After ``runs`` runs nothing more is done.
    """
    finished = threading.Event()

    def tick(ticks: DataFrame, run: int) -> None:
        if runs is not None and run >= runs:
            finished.set()
            return
        if start_us is not None:
            as_of_us = start_us + run * (step_seconds or seconds) * MICROS_PER_SECOND
        else:
            as_of_us = ticks.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if as_of_us is not None:
            with temporary_tables(ticks.sparkSession):
                action(ticks.sparkSession, F.timestamp_micros(F.lit(as_of_us)), run)
        if runs is not None and run == runs - 1:
            finished.set()

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    query = (ticks.writeStream.foreachBatch(tick).option("checkpointLocation", checkpoint)
             .trigger(processingTime=f"{seconds} seconds").start())
    return Timer(query, finished)
