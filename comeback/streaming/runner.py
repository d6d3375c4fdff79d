"""An idempotent `foreachBatch` sink that writes a stream to a versioned table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from comeback.sources.versioned import CommitMarkers, VersionedTable

_LAST_BATCH_MARKER = "last batch"


def start(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, CommitMarkers], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each uncommitted batch's new or updated rows to `write_batch`.

    `write_batch` must include the markers it receives in its final commit to `table`. The checkpoint
    is stored inside the table's directory, so the two always stay together.
    """

    def write_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        marks = {_LAST_BATCH_MARKER: batch_id}
        if is_new_batch(table, marks):
            write_batch(batch_df, marks)
        else:
            # Force evaluation: a stateful query only commits a batch's state if its rows are computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .foreachBatch(write_batch_if_new)
        .trigger(**trigger)
        .start()
    )


def is_new_batch(table: VersionedTable, marks: CommitMarkers) -> bool:
    """Return whether `table` has yet to commit this batch. A restart can replay the last batch."""
    return marks[_LAST_BATCH_MARKER] > table.marks().get(_LAST_BATCH_MARKER, -1)
