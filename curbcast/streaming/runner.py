"""Exactly-once writes from a stream to a table.

Trips can arrive months late and must still be counted, so no watermark could safely evict state from a state store.
The streams therefore keep their state in their target tables, where old months cost nothing until they change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbcast.sources.tables import CommitMarker, Table


def start_stream(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, CommitMarker], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch not yet committed to the table.

    If ``process_batch`` writes to the table, that write must come last and include the commit marker.
    The query triggers at the interval ``every``, such as ``"5 minutes"``, or else stops after the available files.
    The checkpoint is stored in the table's directory, so the two are always moved or dropped together.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        with table.listed_once():
            if table.mark < (batch_id,):
                process_batch(batch_df, (batch_id,))

    writer = stream.writeStream.foreachBatch(process_if_uncommitted).option(
        "checkpointLocation", f"{table.path}/progress"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
