"""End-to-end tests for the batch jobs, including reruns and recovery from interruptions."""

from pathlib import Path

import pytest

from comeback import cli
from comeback.plans import probing, text_runs
from comeback.plans.incremental import RetentionTracker
from comeback.queries import quality, steps, tables
from comeback.schema import (
    FACT_SCHEMA,
    LANDED_FILE_SCHEMA,
    LOG_SCHEMA,
    RESULT_LINE_SCHEMA,
    RETENTION_FIELDS,
    RETENTION_SCHEMA,
)
from comeback.sources import files, jdbc, tsv, versioned
from comeback.sources.day_folders import DayRange
from comeback.sources.versioned import VersionedTable
from comeback.workspace import get_checkpoint_dir, generate_unique_name
from tests.builders import (
    DAY,
    HOUR,
    START_EPOCH_SECONDS,
    avro_file,
    day,
    make_event,
    make_df,
    make_install,
    write_landed_files,
    read_output_lines,
    write_parquet,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.stops import stop_at

EVENT_LOG = [
    make_install(0),
    make_event(25 * HOUR),
    make_install(DAY, ios_ifa=None),
    make_event(5 * DAY, ios_ifa=None),
]
LINES = [b"app\tNULL\tnet\tsite\t0\t0\t1", b"app\tphone\tnet\tsite\t1\t0\t0"]
FACTS = [
    ("app", "phone", "net", "old", 0, 1, None, "ios_ifa"),
    ("app", "phone", "net", "old", 0, 1, None, "ios_ifa"),
    ("app", "siteless", "NULL", "NULL", 1, 1, 1, "ios_ifa"),
    ("app", "unknown site", "NULL", None, 1, 1, 1, None),
]
PREPARED_FACTS = [row[:7] for row in FACTS if row[3] != "NULL"]


@pytest.fixture
def log_path(tmp_path):
    return write_parquet(tmp_path / "log.parquet", EVENT_LOG)


def result_line(line_id, run_day_offset, device_id, flags="1\t0\t0"):
    return (line_id, day(run_day_offset), f"app\t{device_id}\tnet\tsite\t{flags}")


class TestCommandLine:
    def test_retention_can_be_retried_but_rejects_existing_output(
        self, spark, log_path, tmp_path
    ):
        with stop_at(tsv, "write_tsv", call=1, after=True):
            cli.main(["retention", log_path, str(tmp_path / "out")])
        cli.main(["retention", log_path, str(tmp_path / "out")])
        assert read_output_lines(tmp_path / "out") == LINES
        with pytest.raises(FileExistsError, match="already exists"):
            cli.main(["retention", log_path, str(tmp_path / "out")])

    @pytest.mark.parametrize(
        "arguments",
        [
            [],
            ["retention", "input"],
            ["recurrence", "input", "output", "surplus"],
            ["recurrence-run", "log", "22.5.2014", "output"],
            ["query", "no_such_query", "tables"],
        ],
    )
    def test_rejects_invalid_arguments(self, arguments, capsys):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(arguments)
        assert exc_info.value.code == 2
        assert "usage:" in capsys.readouterr().err

    def test_probe_and_count_device_read_raw_files(self, spark, tmp_path, capsys):
        rows = [make_event(0, network_id=None, open_udid="traced")] * 2 + [
            make_event(1, open_udid="traced")
        ]
        root = write_landed_files(tmp_path, [(1, day(0), "00", avro_file(rows))])
        cli.main(["count-device", root, "app", "traced", str(day(0))])
        assert capsys.readouterr().out == "2\n"
        cli.main(["probe", root, "organic", str(day(0)), str(day(0)), "--limit", "1"])
        assert capsys.readouterr().out.count("traced") == 1

    def test_audits_raw_files_in_date_partitions(self, spark, tmp_path):
        valid_avro = avro_file([make_event(0)])
        landed_files = [
            (7, day(0), "00", valid_avro),
            (8, day(1), "05", valid_avro[:-1]),
            (9, day(2), "00", b""),
        ]
        root = write_landed_files(tmp_path / "landed here", landed_files)
        cli.main(["audit-files", root, str(tmp_path / "report")])
        report_df = spark.read.parquet(str(tmp_path / "report")).select(
            "file_id", "d", "status"
        )
        expected = [
            (7, day(0), "ok"),
            (8, day(1), "damaged"),
            (9, day(2), "unreadable"),
        ]
        assert_same_rows(report_df, expected)

    def test_runs_accept_date_range_cohort_day_and_mask_format(
        self, spark, log_path, tmp_path
    ):
        run_args = [log_path, str(day(0)), str(day(7)), str(tmp_path)]
        partition_dir = tmp_path / f"d={day(0)}"
        cli.main(
            ["retention-run", *run_args, "--cohort-day", str(day(0)), "--form", "mask"]
        )
        assert read_output_lines(partition_dir) == [b"app\tphone\tnet\tsite\t4"]
        cli.main(["recurrence-range", *run_args])
        assert len(read_output_lines(partition_dir)) == len(EVENT_LOG)

    def test_direct_and_line_exports_preserve_special_characters(self, spark, tmp_path):
        input_path = write_parquet(
            tmp_path / "log", [row | {"site_id": "c:\\new\ttab"} for row in EVENT_LOG]
        )
        runs_path, direct_path, by_line_path = (
            str(tmp_path / name) for name in ("runs", "direct", "by_line")
        )
        VersionedTable(spark, by_line_path).create(RETENTION_SCHEMA)
        cli.main(
            ["export", input_path, str(day(0)), str(day(7)), runs_path, direct_path]
        )
        cli.main(
            ["export-lines", runs_path, by_line_path, str(tmp_path / "quarantine")]
        )
        for path in (direct_path, by_line_path):
            sites_df = VersionedTable(spark, path).read().select("site_id")
            assert_same_rows(sites_df, [("c:\\new\ttab",)] * 2)

    def test_exports_run_to_database_from_session_config(
        self, spark, settings, tmp_path
    ):
        (tmp_path / "part-0").write_bytes(LINES[0])
        with jdbc.embedded_database(spark) as database:
            settings({f"{jdbc.SETTINGS_PREFIX}url": database.url})
            jdbc.create_table(spark, database, "facts", RETENTION_SCHEMA)
            cli.main(["export-database", str(tmp_path), "facts"])
            stored_df = jdbc.read_table(spark, database, "facts")
            assert_same_rows(stored_df, [("app", "NULL", "net", "site", 0, 0, 1)])

    def test_table_commands_accept_paths(self, spark, tmp_path):
        facts_path = write_parquet(tmp_path / "facts.parquet", FACTS, FACT_SCHEMA)
        cli.main(["prepare-table", facts_path, str(tmp_path / "working")])
        cli.main(["collapse", str(tmp_path / "working"), str(tmp_path / "collapsed")])
        assert VersionedTable(spark, str(tmp_path / "collapsed")).read().count() == 2

    def test_exports_legacy_text_runs_and_quarantines_invalid_lines(
        self, spark, tmp_path
    ):
        target, quarantine = (
            VersionedTable(spark, str(tmp_path / name)) for name in "ab"
        )
        target.create(RETENTION_SCHEMA)
        run_dir = tmp_path / "runs" / f"d={day(0)}"
        run_dir.mkdir(parents=True)
        (run_dir / "part-r-00000").write_bytes(LINES[0] + b"\n" + LINES[1] + b"\r\n")
        cli.main(["export-lines", str(run_dir.parent), target.path, quarantine.path])
        assert_same_rows(target.read(), [("app", "NULL", "net", "site", 0, 0, 1)])
        assert_same_rows(
            quarantine.read().select("run_day", "reason"), [(day(0), "bad_flag")]
        )

    def test_saved_model_scores_later_installs(self, spark, log_path, tmp_path):
        model_path = str(tmp_path / "model")
        scores_path = str(tmp_path / "scores")
        cli.main(["train-model", log_path, str(day(1)), model_path])
        cli.main(["score-installs", log_path, str(day(1)), model_path, scores_path])
        (scored_row,) = spark.read.parquet(scores_path).collect()
        assert scored_row.install_time == START_EPOCH_SECONDS + DAY
        assert 0 < scored_row.score < 0.5

    def test_lists_and_runs_builtin_queries(self, spark, small_dir, tmp_path, capsys):
        cli.main(["list"])
        assert "pick_install" in capsys.readouterr().out
        cli.main(
            ["query", "pick_install", small_dir, "--output", str(tmp_path / "out")]
        )
        assert spark.read.parquet(str(tmp_path / "out")).count() > 0

    def test_rejects_unsupported_input_format(self, spark, tmp_path):
        (tmp_path / "log.csv").write_text("app,phone\n")
        with pytest.raises(ValueError, match="neither Parquet nor Avro"):
            cli.main(["retention", str(tmp_path), str(tmp_path / "out")])

    def test_rejects_missing_columns_and_allows_extra_columns(self, spark, tmp_path):
        extra_column_path, missing_column_path, output_path = (
            str(tmp_path / name) for name in ("wide", "narrow", "out")
        )
        make_df(spark, EVENT_LOG).withColumnRenamed("d", "surplus").write.parquet(
            extra_column_path
        )
        make_df(spark, EVENT_LOG).drop("site_id").write.parquet(missing_column_path)
        with pytest.raises(ValueError, match="lacks the required column.*site_id"):
            cli.main(
                [
                    "clean",
                    missing_column_path,
                    output_path,
                    str(tmp_path / "quarantine"),
                ]
            )
        cli.main(["retention", extra_column_path, output_path])
        assert read_output_lines(tmp_path / "out") == LINES


class TestBackfill:
    EXPECTED = (
        (day(0), "app", "phone", "net", "site", 1, 0, 0),
        (day(0), "app", None, "net", "site", 0, 0, 1),
        (day(1), "app", None, "net", "site", 0, 0, 1),
    )

    def test_restart_builds_only_missing_runs(self, spark, log_path, tmp_path):
        root = tmp_path / "runs"
        # The first two moves mark the non-empty runs as escaped, and the third publishes one run.
        with stop_at(files, "move", call=4):
            text_runs.backfill_retention(spark, log_path, str(root))
        published_parts = set(root.glob("d=*/part-*"))
        assert {part.parent.name for part in published_parts} == {f"d={day(0)}"}

        assert_same_rows(
            text_runs.backfill_retention(spark, log_path, str(root)), self.EXPECTED
        )
        assert published_parts < set(root.glob("d=*/part-*"))
        assert len(list(root.glob("d=*"))) == 3

    def test_rebuild_overwrites_output_even_when_result_is_empty(
        self, spark, log_path, tmp_path
    ):
        root = str(tmp_path / "runs")
        text_runs.backfill_retention(spark, log_path, root, runs_per_job=2)
        extended_log_path = write_parquet(
            tmp_path / "longer.parquet",
            [*EVENT_LOG, make_install(5 * DAY, ios_ifa=None)],
        )
        runs_df = text_runs.backfill_retention(
            spark, extended_log_path, root, rebuild_from=day(1)
        )
        assert_same_rows(runs_df, self.EXPECTED[:2])


class TestIngest:

    def test_probes_reuse_event_table_without_new_tables_or_checkpoints(
        self, spark, odd_dir, capsys
    ):
        table = tables.get_or_create_event_table(spark, odd_dir)
        checkpoint_dir = Path(get_checkpoint_dir(spark))
        state_before = spark.sql("SHOW TABLES").count(), set(checkpoint_dir.iterdir())
        for name in (table, None):
            matches_df = quality.probe_missing_device(spark, odd_dir, table=name)
            assert "InMemoryFileIndex(1 paths)" in get_physical_plan(matches_df)
        cli.main(["probe-table", table, "organic", str(day(0)), str(day(1))])
        assert "true" in capsys.readouterr().out
        assert (
            spark.table(table).count() == tables.read_event_log(spark, odd_dir).count()
        )
        assert (
            spark.sql("SHOW TABLES").count(),
            set(checkpoint_dir.iterdir()),
        ) == state_before

    def test_probe_reports_missing_table_or_column(self, spark):
        table = generate_unique_name("narrow")
        probe_ranges = {"organic": DayRange.single(day(0))}
        with pytest.raises(LookupError, match=table):
            probing.evaluate_probes(spark, table, probe_ranges)
        make_df(spark, EVENT_LOG).drop("network_id").createTempView(table)
        with pytest.raises(ValueError, match="network_id"):
            probing.evaluate_probes(spark, table, probe_ranges)


def test_retention_is_sorted_by_key_in_byte_order(spark, odd_dir, as_if_large):
    rows = steps.sort_by_key(spark, odd_dir).collect()
    keys = [(row.app_id.encode(), row.device_id.encode()) for row in rows]
    assert len(keys) > 20 and keys == sorted(keys)


def test_recurrence_lines_are_in_byte_order_across_files(
    spark, odd_dir, tmp_path, as_if_large
):
    text_runs.recurrence_to_text(
        spark, tables.path(odd_dir, "attribution"), str(tmp_path / "out")
    )
    keys = [line.rpartition(b"\t")[0] for line in read_output_lines(tmp_path / "out")]
    assert len(list((tmp_path / "out").glob("part-*"))) > 1 and keys == sorted(
        set(keys)
    )


class TestIncremental:
    def test_ingests_late_arriving_files_in_processed_range(self, spark, tmp_path):
        tracker = RetentionTracker(spark, str(tmp_path / "tracker"))

        def ingest_file(file_id, arrival_day, *rows):
            root = write_landed_files(
                tmp_path / "log", [(file_id, day(arrival_day), "00", avro_file(rows))]
            )
            tracker.catch_up(root, [DayRange(day(0), day(9))])
            return tracker.installs().first()[-3:], tracker.table.marks()["updates"]

        assert ingest_file(1, 0, make_install(0)) == ((0, 0, 0), 1)
        assert ingest_file(2, 1, make_event(25 * HOUR)) == ((1, 0, 0), 2)
        assert ingest_file(2, 1, make_event(25 * HOUR)) == ((1, 0, 0), 2)
        assert ingest_file(3, 1, make_event(49 * HOUR)) == ((1, 1, 0), 3)

    def test_small_batch_reads_only_affected_bucket(self, spark, tmp_path):
        tracker = RetentionTracker(spark, str(tmp_path))
        tracker.apply(make_df(spark, [make_install(0)]))
        (affected_bucket,) = tmp_path.glob("spans/data/*/bucket=*")
        tracker.apply(
            make_df(spark, [make_install(0, ios_ifa=f"other{n}") for n in range(300)])
        )
        other_bucket_files = [
            f
            for f in tmp_path.glob("spans/data/*/*/*.parquet")
            if f.parent.name != affected_bucket.name
        ]
        for file in other_bucket_files:
            file.write_text("made unreadable by the test")
        tracker.apply(make_df(spark, [make_event(25 * HOUR)]))
        assert len(other_bucket_files) > 10
        assert_same_rows(tracker.retained(), [("app", "phone", "net", "site", 1, 0, 0)])

    def test_compaction_drops_pre_install_activity(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(versioned, "FAN_IN", 2)
        tracker = RetentionTracker(spark, str(tmp_path))
        tracker.apply(
            make_df(spark, [make_install(0), *(make_event(n * DAY) for n in range(7))])
        )
        tracker.apply(make_df(spark, [make_install(4 * DAY)]))
        assert VersionedTable(spark, str(tmp_path / "spans")).read().count() == 3
        assert tracker.installs().first()[-3:] == (1, 0, 0)

    def test_batches_update_table_without_rereading_earlier_partitions(
        self, spark, tmp_path
    ):
        tracker = RetentionTracker(spark, str(tmp_path / "tracker"))

        def ingest_batch(arrival_day, *rows):
            rows = [row | {"d": day(arrival_day)} for row in rows]
            path = write_parquet(tmp_path / f"only_day_{arrival_day}.parquet", rows)
            tracker.catch_up(path, [DayRange.single(day(arrival_day))])
            return [
                (row.install_time - START_EPOCH_SECONDS, *row[-3:])
                for row in tracker.installs().collect()
            ]

        assert ingest_batch(0, make_event(25 * HOUR), make_event(80 * HOUR)) == []
        assert ingest_batch(1, make_install(0)) == [(0, 1, 0, 1)]
        with stop_at(files, "publish_text", call=2):
            ingest_batch(2, make_install(10 * HOUR))
        assert ingest_batch(1, make_install(0)) == [(0, 1, 0, 1)]
        assert ingest_batch(2, make_install(10 * HOUR)) == [(10 * HOUR, 0, 1, 0)]
        assert ingest_batch(3, make_install(0)) == [(10 * HOUR, 0, 1, 0)]
