"""Starting, stopping and interrupting streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

BUDGET_MESSAGE = "epoch budget used up"


class Interrupted(RuntimeError):
    """Raised inside a batch handler to stop a run at an epoch, as a crash would."""


class EpochBudget:
    """Lets ``epochs`` epochs through, then interrupts the run (for recovery drills).

    An interrupted epoch is not committed by Spark, so a restart from the same
    checkpoint runs it again.
    """

    def __init__(self, epochs: int | None):
        self.left = epochs

    def spend(self) -> None:
        if self.left is None:
            return
        if self.left <= 0:
            raise Interrupted(BUDGET_MESSAGE)
        self.left -= 1


def run_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", processing_time: str | None = None,
                      stop: threading.Event | None = None, poll_seconds: float = 0.5) -> bool:
    """Run ``handler`` on every micro-batch until the source is drained or ``stop`` is set.

    With ``processing_time`` unset the query reads what is available and ends; with
    it (for live sources) it runs until ``stop`` is set. Stopping is done from this
    thread, never inside the handler. Returns False if a handler interrupted the run.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    error = None
    try:
        while query.isActive:
            try:
                query.awaitTermination(poll_seconds)
            except StreamingQueryException as exc:
                error = exc
                break
            if stop is not None and stop.is_set():
                query.stop()
        error = error or query.exception()
    finally:
        if query.isActive:
            query.stop()
    if error is not None:
        if BUDGET_MESSAGE in str(error) or BUDGET_MESSAGE in repr(getattr(error, "desc", "")):
            return False
        raise RuntimeError(f"streaming query failed: {error}")
    return True
