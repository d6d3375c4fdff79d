"""Write event timelines for an entire log."""

from pyspark.sql import DataFrame

from comeback.operators.timelines import event_timeline
from comeback.session import small_tasks
from comeback.sources.files import creating, input_bytes


def write_event_timeline(events: DataFrame, output_path: str) -> DataFrame:
    """Write the output of `event_timeline` to a new table and read it back.

    Each task sorts all of its input rows, so input splits are kept small and the partition count
    scales with log size. Spark applies these settings at execution time, so the write must run here.
    """
    spark = events.sparkSession
    with small_tasks(spark, input_bytes(events)), creating(
        spark, output_path
    ) as staging_path:
        timeline = event_timeline(events)
        timeline.write.parquet(staging_path)
    return spark.read.schema(timeline.schema).parquet(output_path)
