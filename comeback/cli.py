"""Command-line interface: one subcommand per job, with arguments derived from the job's signature.

Parameters without a default become positional arguments, and those with a default become options.
DataFrame parameters are passed as table paths.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import chain
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import lookups, probes
from comeback.plans import erasure, exports, ingest, probing, reach, scoring, text_runs
from comeback.plans.incremental import RetentionTracker
from comeback.queries.catalogue import QUERIES
from comeback.schema import DEVICE_KEY, RETENTION_SCHEMA
from comeback.session import build_session
from comeback.sources import files, jdbc, tsv
from comeback.sources.catalog import read_day_table
from comeback.sources.day_folders import DayRange, list_partition_days
from comeback.sources.event_log import detect_file_format, read_log
from comeback.sources.landed_files import read_landing_folders
from comeback.sources.versioned import VersionedTable
from comeback.streaming import commands as streaming


def show_probe(
    spark: SparkSession,
    log_path: str,
    probe: str,
    first_day: date,
    last_day: date,
    limit: int = probes.MAX_EXAMPLES_PER_PROBE,
) -> None:
    """Print example rows flagged by a data-quality probe over a date range."""
    log_df = read_log(spark, log_path, DayRange(first_day, last_day))
    probes.probe(log_df, probe).show(limit, truncate=False)


def show_table_probe(
    spark: SparkSession,
    table: str,
    probe: str,
    first_day: date,
    last_day: date,
    limit: int = probes.MAX_EXAMPLES_PER_PROBE,
) -> None:
    """Print a probe's result and example rows for a catalog event table over a date range."""
    day_range = DayRange(first_day, last_day)
    probing.evaluate_probes(spark, table, {probe: day_range}).show(truncate=False)
    probes.probe(read_day_table(spark, table, day_range), probe).show(
        limit, truncate=False
    )


def name_table(spark: SparkSession, table_path: str, table: str) -> None:
    """Register a warehouse table by name so its current rows can be queried with SQL."""
    VersionedTable(spark, table_path).register(table)


def count_device(
    spark: SparkSession,
    log_path: str,
    app_id: str,
    device_id: str,
    day: date,
    schema_file: str | None = None,
) -> None:
    """Print the organic event count for a given device, app and day."""
    log_df = read_log(spark, log_path, DayRange.single(day), schema_file)
    print(lookups.count_device_events(log_df, app_id, device_id).first().event_count)


def export_run_to_database(spark: SparkSession, run_folder: str, table: str) -> None:
    """Append a run's TSV output to a table in the JDBC database configured on the session."""
    database = jdbc.Database.from_session(spark)
    if database is None:
        raise SystemExit(f"Set {jdbc.SETTINGS_PREFIX}url to name the database")
    exports.export_to_database(
        tsv.read_tsv(spark, run_folder, RETENTION_SCHEMA), database, table
    )


def update_retention(
    spark: SparkSession,
    log_path: str,
    first_day: date,
    last_day: date,
    tracker_path: str,
) -> None:
    """Incrementally update a retention table from a range of daily partitions."""
    RetentionTracker(spark, tracker_path).catch_up(
        log_path, [DayRange(first_day, last_day)]
    )


def tracked_retention_to_text(
    spark: SparkSession, tracker_path: str, output_path: str
) -> None:
    """Export a retention table's currently retained devices to a new TSV directory."""
    if not VersionedTable(spark, tracker_path).exists():
        raise SystemExit(f"There is no retention table at {tracker_path}")
    with files.creating(spark, output_path) as staging_path:
        tsv.write_tsv(
            RetentionTracker(spark, tracker_path).retained(), staging_path, DEVICE_KEY
        )


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query and print its first rows, or write the result to a new Parquet table."""
    result_df = QUERIES[query](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def list_queries() -> None:
    """Print the name and description of each built-in query."""
    print(
        "\n".join(
            f"{name:32}{_get_docstring_summary(query)}"
            for name, query in QUERIES.items()
        )
    )


COMMANDS: dict[str, Callable] = {
    "retention": text_runs.retention_to_text,
    "recurrence": text_runs.recurrence_to_text,
    "retention-run": text_runs.retention_run,
    "recurrence-run": text_runs.recurrence_run,
    "recurrence-range": text_runs.recurrence_range_run,
    "backfill": text_runs.backfill_retention,
    "update-retention": update_retention,
    "dump-retention": tracked_retention_to_text,
    "probe": show_probe,
    "probe-table": show_table_probe,
    "count-device": count_device,
    "audit-files": ingest.store_file_audit,
    "load-files": ingest.load_landed_files,
    "publish-table": ingest.publish_event_table,
    "clean": ingest.store_clean_events,
    "dedup": ingest.store_without_resends,
    "sketch-networks": reach.store_network_sketches,
    "prepare-table": exports.prepare_working_table,
    "name-table": name_table,
    "export": exports.export_retention,
    "export-lines": exports.export_result_lines,
    "export-database": export_run_to_database,
    "upsert-lines": exports.upsert_result_lines,
    "collapse": exports.store_collapsed_facts,
    "warehouse-session": exports.warehouse_session,
    "erase": erasure.erase_devices,
    "train-model": scoring.train_late_return,
    "score-installs": scoring.score_installs,
    "stream-retention": streaming.retention,
    "stream-recurrence": streaming.recurrence,
    "stream-probes": streaming.probes,
    "stream-dedup": streaming.dedup,
    "stream-watch": streaming.watch,
    "stream-files": streaming.landed_files,
    "stream-lines": streaming.result_lines,
    "query": run_query,
    "list": list_queries,
}

_PARSERS = {date: date.fromisoformat, int: int}
_CHOICES = {
    "probe": probes.PROBES,
    "query": QUERIES,
    "log_format": streaming.LOG_STREAM_READERS,
    "form": text_runs.OUTPUT_SCHEMAS,
}
# These jobs return a report that is not persisted, so the CLI prints it.
_REPORTING_COMMANDS = ("warehouse-session", "erase")


def _unwrap_optional_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's type annotation with any `| None` removed."""
    return (get_args(parameter.annotation) or [parameter.annotation])[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="comeback", description="Retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_get_docstring_summary(job), description=job.__doc__
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation is SparkSession:
                continue
            choices = _CHOICES.get(name)
            argument_kwargs = {
                "type": _PARSERS.get(_unwrap_optional_type(parameter), str),
                "choices": choices,
                "help": choices and f"one of {', '.join(choices)}",
                "metavar": name.upper(),
            }
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **argument_kwargs)
            else:
                option = "--" + name.replace("_", "-")
                subparser.add_argument(
                    option, default=parameter.default, **argument_kwargs
                )
    return parser


def _read_input_table(spark: SparkSession, param_name: str, path: str) -> DataFrame:
    """Read the table at `path`, detecting its format among those supported for `param_name`."""
    table = VersionedTable(spark, path)
    if table.exists():
        return table.read()
    if param_name == "log":
        return read_log(spark, path)
    if param_name == "files" and detect_file_format(spark, path) != "parquet":
        return read_landing_folders(spark, path)
    if param_name == "lines" and list_partition_days(spark, path):
        return tsv.read_run_lines(spark, path)
    return spark.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid arguments cause an exit before Spark starts."""
    job_kwargs = vars(build_parser().parse_args(argv))
    command = job_kwargs.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    get_session = partial(build_session, f"comeback {command}")
    for name, parameter in inspect.signature(COMMANDS[command]).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = get_session()
        elif (
            _unwrap_optional_type(parameter) is DataFrame
            and job_kwargs[name] is not None
        ):
            job_kwargs[name] = _read_input_table(get_session(), name, job_kwargs[name])
    result = COMMANDS[command](**job_kwargs)
    if command in _REPORTING_COMMANDS:
        for row in chain([result.columns], result.toLocalIterator()):
            print(*row, sep="\t")
