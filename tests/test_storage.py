"""Tests for the staging area, merge tables, scratch storage and journals."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, raise_error

from footfall.schemas import SchemaError
from footfall.sources import scratch
from footfall.sources.journal import Journal
from footfall.sources.merge_table import MergeTable
from footfall.sources.paths import SharedPath
from footfall.sources.staging import TableExistsError
from tests.building import collect_tuples


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_default_write_mode_fails_if_table_exists(spark, area):
    area.write("numbers", spark.range(2))
    with pytest.raises(TableExistsError):
        area.write("NUMBERS", spark.range(5))
    assert ids(area.read("numbers")) == [0, 1]


def test_replace_overwrites_schema(spark, area):
    area.write("numbers", spark.range(2))
    area.write("numbers", spark.range(1).select(lit("a").alias("text")), "replace")
    assert [row.asDict() for row in area.read("numbers").collect()] == [{"text": "a"}]


def test_failed_replace_preserves_rows_and_leaves_no_orphaned_folders(spark, area):
    area.write("numbers", spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        area.write(
            "numbers",
            spark.range(5).select(raise_error("on purpose").cast("long").alias("id")),
            "replace",
        )
    assert (ids(area.read("numbers")), area.unused_folders()) == ([0, 1], [])


def test_replace_can_read_from_target_table(spark, area):
    report_area = area.inner("report")
    report_area.write("numbers", spark.range(4))
    assert ids(
        report_area.write(
            "numbers", report_area.read("numbers").filter("id > 1"), "replace"
        )
    ) == [2, 3]
    assert ids(spark.read.parquet(*area.unused_folders())) == [0, 1, 2, 3]


@pytest.mark.parametrize("moves, expected", [(0, [0]), (1, [0]), (2, [0, 1])])
def test_replace_interrupted_between_renames_leaves_one_complete_version(
    spark, area, monkeypatch, moves, expected
):
    area.write("numbers", spark.range(1))
    move_to = SharedPath.move_to
    allowed_moves = iter(range(moves))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError), area.replacing(
        "numbers"
    ) as temp_area:
        temp_area.write("numbers", spark.range(2))
        patch.setattr(
            SharedPath, "move_to", lambda *paths: (next(allowed_moves), move_to(*paths))
        )
    assert (area.tables(), ids(area.read("numbers"))) == (["numbers"], expected)
    assert ids(area.write("numbers", spark.range(7, 8), "replace")) == [7]


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, area, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for df in (spark.range(3), spark.range(1)):
        stored_df = area.write(
            "numbers", df.withColumn("key", col("id")), "replace", partition_by=["key"]
        )
    assert ids(stored_df) == [0]


def test_append_creates_table_then_matches_columns_by_name(spark, area):
    area.write("pairs", spark.createDataFrame([(1, 2)], "a int, b int"), "append")
    area.write("pairs", spark.createDataFrame([(2, 1)], "b int, a int"), "append")
    area.write("pairs", spark.createDataFrame([(3,)], "a int"), "append")
    for incompatible_schema in ("c int", "a long"):
        with pytest.raises(SchemaError):
            area.write(
                "pairs", spark.createDataFrame([(4,)], incompatible_schema), "append"
            )
    assert sorted(collect_tuples(area.read("pairs"))) == [(1, 2), (1, 2), (3, None)]


def test_append_ignores_uncommitted_files_from_killed_write(spark, area):
    area.write("numbers", spark.range(1))
    spark.range(7, 8).write.parquet(
        str(area.path("numbers") / "_temporary" / "0" / "task_1_0001_m_000000")
    )
    assert ids(area.write("numbers", spark.range(7, 8), "append")) == [0, 7]


def test_partitioned_table_preserves_types_and_supports_partition_pruning(spark, area):
    days_df = spark.createDataFrame(
        [("20220101", 1), ("20220102", 2), (None, 3)], "date_key string, id int"
    )
    area.write("days", days_df, partition_by=["date_key"])
    area.write("days", days_df, "append")
    assert area.read("days").dtypes == days_df.dtypes
    assert ids(area.read("days")) == [1, 1, 2, 2, 3, 3]
    # Corrupt this partition's files so the query fails unless the partition is pruned.
    for file in Path(str(area.path("days")), "date_key=20220101").glob("*.parquet"):
        file.write_text("unreadable")
    assert ids(
        area.sql("SELECT id FROM days WHERE date_key >= :day", {"day": "20220102"})
    ) == [2, 2]


@pytest.mark.parametrize(
    "name, mode",
    [("", "replace"), ("../other", "replace"), ("a/b", "fail"), ("a", "overwrite")],
)
def test_write_rejects_invalid_table_names_and_modes(spark, area, name, mode):
    with pytest.raises(ValueError):
        area.write(name, spark.range(1), mode)


def test_parameter_binding_prevents_sql_injection(spark, area):
    area.write("names", spark.createDataFrame([("a",), ("it's",)], "name string"))
    assert collect_tuples(
        area.sql("SELECT * FROM names WHERE name = :name", {"name": "it's"})
    ) == [("it's",)]
    assert (
        collect_tuples(area.sql("SELECT * FROM names WHERE name = ?", ["' OR ''='"]))
        == []
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scratch.materialize(spark.range(3))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert all(str(tmp_path) in file for file in unscoped_df.inputFiles())
    assert ids(unscoped_df) == [0, 1, 2]


def test_local_mode_falls_back_to_temp_dir_without_modifying_session(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context_without_setter = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None
    )
    assert scratch._checkpoint_dir(
        SimpleNamespace(conf={}, sparkContext=context_without_setter)
    ) == str(tmp_path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_journal_returns_latest_committed_entry(area):
    journal = Journal(area.root / "journal")
    assert journal.latest() is None
    for number in range(11):
        journal.append({"number": number})
    Path(str(area.root / "journal" / ".draft")).write_text('{"numb')
    assert Journal(area.root / "journal").latest() == {"number": 10}
    with pytest.raises(FileExistsError):
        (area.root / "journal" / "0000000001.json").create("{}")


@pytest.fixture
def tens(spark, area) -> MergeTable:
    table = area.merge_table("tens", "id long", part_of=floor(col("id") / 10))
    table.replace(spark.range(0, 120, 5))
    return table


def test_merge_rewrites_only_affected_partitions(spark, tens):
    files_before = set(tens.read().inputFiles())
    tens.merge(
        spark.range(11, 13), lambda target_df, changes_df: target_df.union(changes_df)
    )
    assert ids(tens.read()) == sorted([*range(0, 120, 5), 11, 12])
    assert all(
        "part=1/" in file for file in files_before ^ set(tens.read().inputFiles())
    )
    assert [Path(folder).name for folder in tens.unused_folders()] == ["part=1"]


def test_merge_table_instance_cleans_up_only_its_own_superseded_versions(
    spark, area, tens
):
    reopened_table = area.merge_table("tens", "id long", part_of=floor(col("id") / 10))
    for row_id in range(11, 15):
        reopened_table.merge(
            spark.range(row_id, row_id + 1),
            lambda target_df, changes_df: target_df.union(changes_df),
        )
    remaining_versions = sorted(
        ids(spark.read.parquet(folder)) for folder in area.unused_folders()
    )
    assert remaining_versions == [[10, 11, 12, 13, 15], [10, 15]]


def test_append_keeps_existing_files_until_partition_needs_compaction(
    spark, tens, monkeypatch
):
    monkeypatch.setattr("footfall.sources.merge_table._FOLDERS_PER_PART", 3)
    files_before = set(tens.read().inputFiles())
    for row_id in (11, 12, 12):
        tens.append(spark.range(row_id, row_id + 1), f"batch {row_id}")
    assert files_before < set(tens.read().inputFiles())
    tens.append(spark.range(13, 14), "last")
    assert (ids(tens.read({1})), len(tens.read({1}).inputFiles())) == (
        [10, 11, 12, 13, 15],
        1,
    )


def test_merge_table_supports_sql_but_rejects_staging_area_appends(spark, area, tens):
    assert collect_tuples(area.sql("SELECT count(*), max(id) FROM tens")) == [(24, 115)]
    with pytest.raises(ValueError, match="cannot be appended to"):
        area.write("tens", spark.range(1), "append")


def test_merge_drops_empty_partitions(spark, tens):
    tens.merge(
        spark.range(10, 120),
        lambda target_df, changes_df: target_df.subtract(changes_df),
    )
    assert (ids(tens.read()), tens.parts()) == ([0, 5], {0})


def test_merge_skips_replayed_batch(spark, tens):
    for _ in range(2):
        tens.merge(
            spark.range(1, 2),
            lambda target_df, changes_df: target_df.union(changes_df),
            batch="first",
        )
    assert ids(tens.read({0})) == [0, 1, 5]


def test_replace_rejects_rows_outside_target_partitions(spark, tens):
    with pytest.raises(ValueError):
        tens.replace(spark.range(5, 15), parts={0})
    assert ids(tens.read()) == list(range(0, 120, 5))
