"""Starting, finishing and following streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from switchboard.streaming.sinks import BEFORE_FIRST


class Running:
    """A job that keeps running: its queries, in the order in which data passes them, and its output so far."""

    def __init__(self, queries: Sequence[StreamingQuery], read: Callable[[], DataFrame]):
        self.queries = list(queries)
        self._read = read

    def output(self) -> DataFrame:
        """The job's table as of now; it has no rows before the first micro-batch is written."""
        return self._read()

    def catch_up(self) -> None:
        """Wait until everything that has arrived by now is processed."""
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start(
    stream: DataFrame,
    checkpoint: str,
    each_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    trigger: str | None = None,
    sink_path: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query; ``trigger=None`` processes what is available and stops,
    otherwise it is a processing-time interval such as ``"10 seconds"``.

    A query that keeps running first puts an empty micro-batch through
    ``each_batch``, so that its output tables exist from the start.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if each_batch is not None:
        if trigger is not None:
            each_batch(stream.sparkSession.createDataFrame([], stream.schema), BEFORE_FIRST)
        writer = writer.foreachBatch(each_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with the default trigger to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def result(trigger: str | None, queries: Sequence[StreamingQuery], read: Callable[[], DataFrame]) -> DataFrame | Running:
    """The output table once the input is drained or, with a trigger, a handle on the running job."""
    if trigger is not None:
        return Running(queries, read)
    finish(*queries)
    return read()
