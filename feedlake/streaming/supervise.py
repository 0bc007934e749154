"""Running groups of streaming queries that share a lifetime."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


# Seconds between checks of a group of queries.
POLL_SECONDS = 0.2

KEPT_UPDATES = "spark.sql.streaming.numRecentProgressUpdates"


def _ended(query: StreamingQuery) -> bool:
    """Whether the query has ended; raises its error if it failed."""
    return bool(query.awaitTermination(POLL_SECONDS))


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query ends; if one fails, stop the others and raise.

    Queries with a one-shot trigger end on their own when they have
    processed their input; a query that fails takes the group down with it.
    Only the given queries are watched, so other queries of the session (and
    their past failures) do not interfere.
    """
    pending = list(queries)
    waited = 0.0
    try:
        while pending:
            for q in list(pending):
                if _ended(q):
                    pending.remove(q)
            waited += POLL_SECONDS
            if timeout_s is not None and waited >= timeout_s:
                raise TimeoutError(f"{len(pending)} streaming queries still running")
    finally:
        for q in pending:
            if q.isActive:
                q.stop()


def stop_all_when_one_ends(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Run continuously until any query ends, then stop the rest (re-raising a failure)."""
    try:
        while not any(_ended(q) for q in queries):
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as behind the watermark, over the whole run.

    Spark keeps a run's last updates only (``spark.sql.streaming.numRecentProgressUpdates``).
    A run that reached this number may have lost some, so it raises instead of counting too few.
    """
    recent = query.recentProgress
    if len(recent) >= int(SparkSession.active().conf.get(KEPT_UPDATES)):
        raise ValueError(f"the run made more progress updates than {KEPT_UPDATES} keeps; count shorter runs")
    total = 0
    for progress in recent:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total


class DroppedRows(StreamingQueryListener):
    """Adds up the rows that queries drop as behind the watermark, over any number of updates."""

    def __init__(self):
        self._dropped: Counter[str] = Counter()
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._news:
            self._dropped[str(event.progress.runId)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def of(self, query: StreamingQuery, timeout_s: float = 60) -> int:
        """The rows dropped in a run that has ended; updates arrive in order, so the last one is waited for."""
        run = str(query.runId)
        with self._news:
            if not self._news.wait_for(lambda: run in self._ended, timeout_s):
                raise TimeoutError(f"no end of run {run} was reported")
            return self._dropped[run]


@contextmanager
def counting_dropped_rows(spark: SparkSession) -> Iterator[DroppedRows]:
    """Count the dropped rows of all queries that start inside the block."""
    listener = DroppedRows()
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        spark.streams.removeListener(listener)
