"""Test TSV storage, day partitions, versioned tables, JDBC access and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from comeback import workspace
from comeback.sources import files, jdbc, tsv, versioned
from comeback.sources.day_folders import (
    REPLACED_DIR,
    DayRange,
    list_partition_days,
    replacing_days,
)
from comeback.sources.versioned import MergeKey, VersionedTable
from tests.builders import EDGE_CASE_STRINGS, day, make_df, read_output_lines
from tests.compare import assert_same_rows
from tests.stops import stop_at

PAIR_SCHEMA = "name string, number int"


def with_failing_column(df):
    return df.withColumn("number", raise_error(lit("stopped")).cast("int"))


class TestText:
    def test_edge_case_strings_round_trip(self, spark, tmp_path):
        texts = [*EDGE_CASE_STRINGS, None]
        df = make_df(
            spark, [(t, n, t) for n, t in enumerate(texts)], "a string, n int, b string"
        )
        one_row_per_file_df = df.repartitionByRange(len(texts), "n")
        tsv.write_tsv(one_row_per_file_df, str(tmp_path / "out"))
        assert_same_rows(tsv.read_tsv(spark, str(tmp_path / "out"), df.schema), df)

    def test_part_files_are_sorted_by_key_in_byte_order(
        self, spark, tmp_path, as_if_large
    ):
        rows = [(name, 1) for name in ("é", "b", "Z", "a b", "a", "", "M")] + [
            (None, None)
        ]
        tsv.write_tsv(
            make_df(spark, rows, PAIR_SCHEMA), str(tmp_path / "out"), ["name"]
        )
        assert len(list((tmp_path / "out").glob("part-*"))) > 1
        expected = [
            "\t1",
            "M\t1",
            "NULL\tNULL",
            "Z\t1",
            "a\t1",
            "a b\t1",
            "b\t1",
            "é\t1",
        ]
        assert read_output_lines(tmp_path / "out") == [
            line.encode() for line in expected
        ]

    def test_wrong_field_count_raises_error_with_file_name(self, spark, tmp_path):
        (tmp_path / "part-7").write_text("a\t1\nb\t2\tsurplus\n")
        with pytest.raises(
            SparkRuntimeException, match="Expected 2 .* fields .*part-7"
        ):
            tsv.read_tsv(
                spark, str(tmp_path), make_df(spark, [], PAIR_SCHEMA).schema
            ).collect()

    def test_rerun_overwrites_only_its_partition_even_when_empty(self, spark, tmp_path):
        df = make_df(spark, [("a", 1)], PAIR_SCHEMA)
        root = str(tmp_path)
        for run_day in (day(0), day(0), day(1), day(2)):
            tsv.overwrite_run(df, root, run_day)
        tsv.overwrite_run(df.limit(0), root, day(1))
        runs_df = tsv.read_runs(spark, root, df.schema)
        assert_same_rows(runs_df, [(day(0), "a", 1), (day(2), "a", 1)])
        assert list_partition_days(spark, root) == [day(0), day(1), day(2)]
        (backup_dir,) = (tmp_path / REPLACED_DIR).glob(f"*/d={day(1)}")
        assert read_output_lines(backup_dir) == [b"a\t1"]

    def test_failed_rerun_preserves_previous_output(self, spark, tmp_path):
        df = make_df(spark, [("a", 1)], PAIR_SCHEMA)
        tsv.overwrite_run(df, str(tmp_path), day(0))
        with pytest.raises(Exception, match="stopped"):
            tsv.overwrite_run(with_failing_column(df), str(tmp_path), day(0))
        (partition_dir,) = tmp_path.iterdir()
        assert read_output_lines(partition_dir) == [b"a\t1"]

    def test_interrupted_partition_swap_preserves_previous_output(
        self, spark, tmp_path
    ):
        df = make_df(spark, [("a", 1)], PAIR_SCHEMA)
        tsv.overwrite_run(df, str(tmp_path), day(0))
        with stop_at(files, "move", call=2), replacing_days(
            spark, str(tmp_path), [day(0)]
        ):
            pass
        assert_same_rows(tsv.read_run(spark, str(tmp_path), day(0), df.schema), df)

    def test_unescapes_backslashes_only_in_partitions_written_with_escaping(
        self, spark, tmp_path
    ):
        df = make_df(spark, [("c:\\new\\tab", 1)], PAIR_SCHEMA)
        root = tmp_path / "all runs"
        tsv.overwrite_run(df, str(root), day(0))
        (root / f"d={day(1)}").mkdir()
        (root / f"d={day(1)}" / "part-0").write_text("c:\\new\\tab\t1\n")
        assert_same_rows(tsv.read_run(spark, str(root), day(1), df.schema), df)
        runs_df = tsv.read_runs(spark, str(root), df.schema)
        assert_same_rows(runs_df.drop("run_day"), df.union(df))

    def test_lines_are_numbered_in_file_order(self, spark, tmp_path, settings):
        settings({"spark.sql.files.maxPartitionBytes": "100"})
        (run_dir := tmp_path / f"d={day(0)}").mkdir()
        for name, numbers in (("part-0", range(1, 3)), ("part-1", range(3, 200))):
            (run_dir / name).write_text("".join(f"{number}\n" for number in numbers))
        lines_df = tsv.read_run_lines(spark, str(tmp_path)).select(
            "line_id", "line_text"
        )
        assert_same_rows(lines_df, [(number, str(number)) for number in range(1, 200)])

    def test_rejects_reversed_day_range(self):
        with pytest.raises(ValueError, match="after the last day"):
            DayRange(day(1), day(0))


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        df = make_df(spark, [("a", 1), ("a", 1), (None, 2)], PAIR_SCHEMA)
        table = VersionedTable(spark, str(tmp_path / "table"))
        table.create(df.schema)
        assert table.read().count() == 0
        table.append(df, {"first": True})
        return table

    def test_append_resolves_columns_by_position(self, spark, table):
        table.append(make_df(spark, [("b", 3)], "x string, y int"))
        assert_same_rows(table.read().where("number > 1"), [(None, 2), ("b", 3)])

    def test_delete_keeps_rows_where_predicate_is_null(self, table):
        snapshot_df = table.read()
        table.delete_where(col("name") == "a")
        assert_same_rows(table.read(), [(None, 2)])
        assert snapshot_df.count() == 3
        assert len(table.unused_folders()) == 1

    def test_drop_column_updates_schema_for_new_readers(self, spark, table):
        table.drop_column("name")
        assert_same_rows(VersionedTable(spark, table.path).read(), [(1,), (1,), (2,)])
        with pytest.raises(ValueError, match="no column"):
            table.drop_column("name")

    @pytest.mark.parametrize(
        "change", [VersionedTable.append, VersionedTable.overwrite]
    )
    def test_failed_write_leaves_rows_and_metadata_unchanged(self, table, change):
        with pytest.raises(Exception, match="stopped"):
            change(table, with_failing_column(table.read()), {"second": True})
        assert (table.read().count(), table.marks()) == (3, {"first": True})

    def test_repeated_named_load_replaces_rows_without_duplicating(self, spark, table):
        for number in (8, 9):
            table.append(make_df(spark, [("run", number)], PAIR_SCHEMA), load="run")
        assert_same_rows(table.read().where("name = 'run'"), [("run", 9)])
        table.overwrite(table.read())
        with pytest.raises(ValueError, match="rewritten"):
            table.append(make_df(spark, [("run", 10)], PAIR_SCHEMA), load="run")

    def test_path_and_sql_readers_see_latest_rows_after_upserts(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versioned, "FAN_IN", 2)
        table = VersionedTable(spark, str(tmp_path))
        name = workspace.generate_unique_name("pairs")
        table.create(
            make_df(spark, [], PAIR_SCHEMA).schema,
            key=MergeKey(["name"], ["number"], "number = 9"),
        )
        table.register(name)
        updates = (
            [("a", 1), ("b", 5)],
            [("a", 3), ("c", 9)],
            [("b", 4), (None, 0)],
            [],
            [("c", 1)],
        )
        for update, expected_parts in zip(updates, [1, 1, 2, 1, 2]):
            table.upsert(make_df(spark, update, PAIR_SCHEMA))
            assert table.part_count() == expected_parts
        for df in (
            VersionedTable(spark, str(tmp_path)).read(),
            spark.sql(f"TABLE {name}"),
        ):
            assert_same_rows(df, [("a", 3), ("b", 5), (None, 0)])

    def test_catalog_entry_reflects_other_writers_and_rejects_name_conflicts(
        self, spark, table, tmp_path
    ):
        table.register(name := workspace.generate_unique_name("pairs"))
        VersionedTable(spark, table.path).drop_column("name")
        assert name in [entry.name for entry in spark.catalog.listTables(pattern=name)]
        assert_same_rows(spark.sql(f"SELECT * FROM {name}"), [(1,), (1,), (2,)])
        (other_table := VersionedTable(spark, str(tmp_path / "other"))).create(
            table.read().schema
        )
        with pytest.raises(ValueError, match="is taken"):
            other_table.register(name)


class TestDatabase:
    @pytest.fixture
    def database(self, spark):
        with jdbc.embedded_database(spark) as database:
            jdbc.execute(
                spark, database, "CREATE TABLE target (label VARCHAR(5000), amount INT)"
            )
            jdbc.execute(spark, database, "INSERT INTO target VALUES ('old', 0)")
            yield database

    def test_appends_to_existing_table_and_reads_in_parallel(self, spark, database):
        rows = [
            (text, None)
            for text in (*EDGE_CASE_STRINGS, None, *(f"{n:x}F" for n in range(16)))
        ] * 2
        jdbc.append_rows(make_df(spark, rows, PAIR_SCHEMA), database, "target")
        stored_df = jdbc.read_table(spark, database, "target", split_by="LABEL")
        assert_same_rows(stored_df, [("old", 0), *rows])
        assert (
            stored_df.select(spark_partition_id()).distinct().count()
            == database.max_connections
        )

    def test_task_retry_does_not_duplicate_rows(self, spark, database, monkeypatch):
        original_stage = jdbc._stage
        attempt_counts = iter([2, 1])

        def stage_with_retry(*args):
            for _ in range(next(attempt_counts)):
                original_stage(*args)

        monkeypatch.setattr(jdbc, "_stage", stage_with_retry)
        jdbc.append_rows(make_df(spark, [("new", 1)], PAIR_SCHEMA), database, "target")
        assert_same_rows(
            jdbc.read_table(spark, database, "target"), [("old", 0), ("new", 1)]
        )

    def test_loads_config_from_session_and_hides_credentials_in_repr(
        self, spark, settings
    ):
        # The URL and password are dummy test values.
        dummy_config = {
            "url": "jdbc:example://warehouse.invalid/facts",
            "password": "made-up",
        }
        assert jdbc.Database.from_session(spark) is None
        settings(
            {jdbc.SETTINGS_PREFIX + key: value for key, value in dummy_config.items()}
        )
        settings({f"{jdbc.SETTINGS_PREFIX}maxConnections": "3"})
        database = jdbc.Database.from_session(spark)
        assert database.max_connections == 3
        assert {"url": database.url, **database.properties} == dummy_config
        assert not any(value in repr(database) for value in dummy_config.values())


class TestWorkspace:
    def test_scratch_paths_are_unique_and_under_checkpoint_dir(self, spark):
        paths = {workspace.new_scratch_path(spark, "trial") for _ in range(2)}
        assert len(paths) == 2
        assert {Path(path).parent for path in paths} == {
            Path(workspace.get_checkpoint_dir(spark))
        }

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_configured_checkpoint_dir(self, master):
        sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
