"""Retention and recurrence jobs that write TSV output sorted by key."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.normalize import normalize_events
from comeback.operators.recurrence import compute_range_partitioned_recurrence
from comeback.operators.retention import (
    flags_to_mask,
    install_retention,
    compute_sliding_retention,
)
from comeback.schema import (
    DEVICE_KEY,
    EVENT_KEY,
    RECURRENCE_SCHEMA,
    RETENTION_MASK_SCHEMA,
    RETENTION_SCHEMA,
)
from comeback.session import small_python_batches, small_tasks
from comeback.sources import files, tsv
from comeback.sources.day_folders import (
    DayRange,
    collect_distinct_days,
    list_partition_days,
)
from comeback.sources.event_log import read_log

# A regular run reads its own day partition and the following seven.
RUN_WINDOW_DAYS = 8

# Retention is written as either three flag columns or a single bitmask.
OUTPUT_SCHEMAS = {"flags": RETENTION_SCHEMA, "mask": RETENTION_MASK_SCHEMA}


def _compute_run_retention(
    spark: SparkSession,
    path: str,
    days: DayRange | None,
    cohort_day: date | None,
    form: str,
) -> DataFrame:
    if form not in OUTPUT_SCHEMAS:
        raise ValueError(
            f"The output form is {' or '.join(OUTPUT_SCHEMAS)}, not {form!r}"
        )
    events = normalize_events(
        read_log(spark, path, days, unused=("event_name", "event_type"))
    )
    retention_df = install_retention(events, cohort_day=cohort_day)
    return flags_to_mask(retention_df) if form == "mask" else retention_df


def _compute_run_recurrence(
    spark: SparkSession, path: str, days: DayRange | None
) -> DataFrame:
    events = normalize_events(read_log(spark, path, days, unused=("site_id",)))
    return compute_range_partitioned_recurrence(events, tsv.line_key(EVENT_KEY))


def retention_to_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    cohort_day: date | None = None,
    form: str = "flags",
) -> DataFrame:
    """Write install retention for the entire log to a new directory. See `retention_run` for options."""
    with small_python_batches(spark), files.creating(
        spark, output_path
    ) as staging_path:
        tsv.write_tsv(
            _compute_run_retention(spark, input_path, None, cohort_day, form),
            staging_path,
            DEVICE_KEY,
        )
    return tsv.read_tsv(spark, output_path, OUTPUT_SCHEMAS[form])


def recurrence_to_text(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write event recurrence for the entire log to a new directory."""
    with small_python_batches(spark), files.creating(
        spark, output_path
    ) as staging_path:
        tsv.write_tsv(_compute_run_recurrence(spark, input_path, None), staging_path)
    return tsv.read_tsv(spark, output_path, RECURRENCE_SCHEMA)


def retention_run(
    spark: SparkSession,
    log_path: str,
    first_day: date,
    last_day: date,
    output_root: str,
    cohort_day: date | None = None,
    form: str = "flags",
) -> DataFrame:
    """Compute install retention over a date range and overwrite the run `d=<first_day>`.

    If `cohort_day` is set, installs after that UTC day are ignored. `form` is a key of `OUTPUT_SCHEMAS`.
    """
    retention_df = _compute_run_retention(
        spark, log_path, DayRange(first_day, last_day), cohort_day, form
    )
    with small_python_batches(spark):
        tsv.overwrite_run(retention_df, output_root, first_day, DEVICE_KEY)
    return tsv.read_run(spark, output_root, first_day, OUTPUT_SCHEMAS[form])


def recurrence_range_run(
    spark: SparkSession,
    log_path: str,
    first_day: date,
    last_day: date,
    output_root: str,
) -> DataFrame:
    """Compute event recurrence over a date range and overwrite the run `d=<first_day>`."""
    recurrence_df = _compute_run_recurrence(
        spark, log_path, DayRange(first_day, last_day)
    )
    with small_python_batches(spark):
        tsv.overwrite_run(recurrence_df, output_root, first_day)
    return tsv.read_run(spark, output_root, first_day, RECURRENCE_SCHEMA)


def recurrence_run(
    spark: SparkSession, log_path: str, day: date, output_root: str
) -> DataFrame:
    """Compute event recurrence for one day partition and overwrite the run `d=<day>`."""
    return recurrence_range_run(spark, log_path, day, day, output_root)


def backfill_retention(
    spark: SparkSession,
    log_path: str,
    output_root: str,
    *,
    rebuild_from: date | None = None,
    runs_per_job: int = 32,
) -> DataFrame:
    """Backfill retention runs for all days in the log that do not have one yet.

    A run's partition is published only when complete, so a restart resumes with the missing runs.
    Runs on or after `rebuild_from` are rebuilt even if they exist, to include late-arriving events.
    Each job builds `runs_per_job` runs from a single scan of their days instead of one scan per run.
    """
    completed_days = {
        day
        for day in list_partition_days(spark, output_root)
        if day < (rebuild_from or date.max)
    }
    log_days = list_partition_days(spark, log_path) or collect_distinct_days(
        read_log(spark, log_path)
    )
    pending_days = [day for day in log_days if day not in completed_days]
    for start in range(0, len(pending_days), runs_per_job):
        run_days = pending_days[start : start + runs_per_job]
        scan_range = DayRange(
            run_days[0], run_days[-1] + timedelta(RUN_WINDOW_DAYS - 1)
        )
        events = normalize_events(read_log(spark, log_path, scan_range))
        retention_df = compute_sliding_retention(events, run_days, RUN_WINDOW_DAYS)
        # Spans are held in memory during aggregation, and again for each run whose window includes them.
        with small_tasks(spark, files.input_bytes(events)):
            tsv.overwrite_runs(retention_df, output_root, run_days, DEVICE_KEY)
    return tsv.read_runs(spark, output_root, RETENTION_SCHEMA)
