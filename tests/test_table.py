"""Tests for table writes, partition-level rewrites and crash recovery."""

from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit

from loadledger.scratch import Scratch, get_checkpoint_dir
from loadledger.sources.folder import Sandbox, TableFolder
from loadledger.sources.layouts import PartitionLayout, by_key_hash, by_range
from loadledger.sources.table import CorruptRedoTableError, Table
from tests.builders import (
    SimulatedCrash,
    list_data_files,
    make_df,
    stopping_after,
    values,
)

SCHEMA = "key int, part int"
ROWS = [(1, 1), (2, 1), (3, 2), (4, None), (None, 3)]
LAYOUTS = {
    "unpartitioned": None,
    "by a column": PartitionLayout("part"),
    "derived": by_key_hash("key", 3),
}


@pytest.fixture(params=LAYOUTS.values(), ids=list(LAYOUTS))
def table(request, spark, db):
    return db.table("t").create_from(make_df(spark, SCHEMA, ROWS), request.param)


def test_create_preserves_existing_rows(spark, db, table):
    db.table("t").create_from(make_df(spark, SCHEMA, [(9, 9)])).create(
        table.read().schema
    )
    assert values(db.read("t")) == values(make_df(spark, SCHEMA, ROWS))


def test_delete_keeps_rows_where_predicate_is_null(table):
    assert table.delete(col("key") > 1) == 3
    assert values(table.read()) == [(None, 3), (1, 1)]


def test_update_can_move_row_to_unmatched_partition(table):
    def move_row(df):
        return df.selectExpr(
            "if(key = 3, 1, key) AS key", "if(key = 3, 1, part) AS part"
        )

    assert table.update(col("key") == 3, move_row) == 1
    assert values(table.read()) == [(None, 3), (1, 1), (1, 1), (2, 1), (4, None)]


def test_update_matching_transforms_only_matching_rows(table):
    assert (
        table.update_matching(
            col("key") > 2, lambda df: df.withColumn("key", col("key") * 10)
        )
        == 2
    )
    assert values(table.read()) == [(None, 3), (1, 1), (2, 1), (30, 2), (40, None)]


@pytest.mark.parametrize(
    "incoming", [[(9, 1)], [(3, 1), (9, 7)]], ids=["new key", "moving key"]
)
def test_merge_preserves_other_rows_in_rewritten_partitions(spark, table, incoming):
    source_df = make_df(spark, SCHEMA, incoming)
    table.merge(
        source_df,
        "key",
        lambda df: df.join(source_df, "key", "left_anti").unionByName(source_df),
    )
    assert (
        dict(values(table.read())) == dict(ROWS + incoming)
        and table.read().count() == len(ROWS) + 1
    )


def test_replace_is_idempotent(spark, table):
    keys_df = make_df(spark, "key int", [(1,), (3,), (7,), (None,)])
    replacement_df = make_df(spark, SCHEMA, [(1, 1), (1, 5), (7, None)])
    for _ in range(2):
        table.replace(keys_df, replacement_df)
        assert values(table.read()) == [(1, 1), (1, 5), (2, 1), (4, None), (7, None)]


def test_failed_rewrite_leaves_table_unchanged(db, table):
    files_before = list_data_files(db, "t")
    with pytest.raises(Exception, match="no good"):
        table.rewrite_all(
            lambda df: df.filter(isnull(assert_true(col("key") != 2, lit("no good"))))
        )
    db.table("t")
    assert list_data_files(db, "t") == files_before


def test_next_writer_completes_interrupted_rewrite(db, table):
    def truncate_and_crash(self, *args, **kwargs):
        self.truncate()
        raise SimulatedCrash

    with patch.object(Table, "_write", truncate_and_crash), pytest.raises(
        SimulatedCrash
    ):
        table.rewrite_all(lambda df: df.filter("key != 3"), portion=4)
    assert db.read("t").isEmpty() and table.last_portion() == -1

    assert values(db.table("t").read()) == [(1, 1), (2, 1), (4, None)]
    assert table.last_portion() == 4 and db.list_tables() == ["t"]


@pytest.mark.parametrize("rows_left", [0, 2])
def test_recovery_rejects_redo_table_with_missing_rows(spark, db, table, rows_left):
    with patch.object(Table, "_write", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.rewrite_all(lambda df: df.filter("key != 3"))
    redo_table = Table(spark, f"{table.name}__redo")
    assert (
        Path(redo_table.describe()["location"]).parent
        == Path(table.describe()["location"]).parent
    )
    redo_table.overwrite(
        make_df(spark, redo_table.read().schema, redo_table.read().take(rows_left))
    )
    files_before = list_data_files(db, "t")
    with pytest.raises(CorruptRedoTableError, match=f"{rows_left} of its 3 rows"):
        db.table("t")
    assert list_data_files(db, "t") == files_before


def test_greatest_skips_empty_highest_partition(spark, db):
    table = db.table("t").create_from(
        make_df(spark, SCHEMA, [*ROWS, (95, 1)]), by_range("key", 2)
    )
    assert table.greatest("key") == 95
    table.overwrite_partition(47, make_df(spark, SCHEMA, []))
    assert (table.greatest("key"), table.greatest("part")) == (4, 3)


def test_recovers_from_crash_before_dropping_empty_partitions(db, table):
    with stopping_after(writes=1):
        table.delete(col("key") >= 2)
    assert values(db.table("t").read()) == [(None, 3), (1, 1)]


def test_only_affected_partitions_are_rewritten(spark, db):
    table = db.table("t").create_from(
        make_df(spark, SCHEMA, ROWS), PartitionLayout("part")
    )
    files_before = list_data_files(db, "t")
    assert table.delete(col("key") == 99) == 0
    assert list_data_files(db, "t") == files_before
    table.delete(col("key") == 1)
    assert list_data_files(db, "t") & files_before == {
        path for path in files_before if "/part=1/" not in path
    }


def test_rewrite_with_shuffle_writes_one_file_per_partition(spark, db):
    input_df = spark.range(2400).selectExpr("int(id) AS key", "int(id % 24) AS part")
    table = db.table("t").create_from(input_df, PartitionLayout("part"))
    table.rewrite_all(lambda df: df.repartition(8, "key"))
    assert len(list_data_files(db, "t")) == 24 and values(table.read()) == values(
        input_df
    )


def test_deleted_rows_do_not_reappear_in_external_table(spark, db, tmp_path):
    spark.sql(
        f"CREATE TABLE {db.name}.t ({SCHEMA}) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/t'"
    )
    table = db.table("t")
    table.append(make_df(spark, SCHEMA, ROWS))
    table.delete(col("key") == 3)
    table.delete(col("key") == 4)
    table.append(make_df(spark, SCHEMA, [(8, 2), (9, None)]))
    assert values(table.read(), "key") == [None, 1, 2, 8, 9]


def test_overwrite_ignores_session_partition_overwrite_mode(spark, configure, table):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    assert table.overwrite(make_df(spark, SCHEMA, [(8, 1)])) == 1
    assert values(table.read()) == [(8, 1)]


def test_append_matches_columns_by_name_and_rejects_extra_columns(spark, table):
    table.append(make_df(spark, "part int, key int", [(2, 9)]))
    assert (9, 2) in values(table.read())
    with pytest.raises(ValueError, match="extra"):
        table.append(make_df(spark, f"{SCHEMA}, extra int", [(1, 1, 1)]))


def test_table_created_from_non_nullable_schema_accepts_nulls(spark, db):
    table = db.table("t").create(
        spark.sql("SELECT 1 AS key, 1 AS part").schema, PartitionLayout("part")
    )
    assert table.append(make_df(spark, SCHEMA, ROWS)) == len(ROWS)
    assert table.read().filter("part IS NULL").count() == 1


def test_rejects_micro_batch_id_from_another_checkpoint(table):
    table.rewrite_all(lambda df: df, portion=3)
    assert table.has_portion(3) and not table.has_portion(4)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.has_portion(0)


@pytest.mark.parametrize("layout", [None, PartitionLayout("part")])
def test_compaction_preserves_rows_in_fewer_sorted_files(spark, db, layout):
    input_df = spark.range(0, 600, 1, 12).selectExpr(
        "hash(id) AS key", "int(id % 2) AS part"
    )
    table = db.table("t").create(input_df.schema, layout)
    table.append(input_df, gather=False)
    assert len(list_data_files(db, "t")) >= 12

    table.compact(["key"])

    assert len(list_data_files(db, "t")) <= 2 and values(table.read()) == values(
        input_df
    )
    for path in list_data_files(db, "t"):
        keys = pq.ParquetFile(urlparse(path).path).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_scratch_space_removes_only_its_own_directory(spark):
    with Scratch(spark) as outer_scratch:
        outer_df = outer_scratch.stage(spark.range(3))
        with Scratch(spark) as inner_scratch:
            inner_df, row_count = inner_scratch.stage_counted(spark.range(5))
            path = Path(urlparse(inner_df.inputFiles()[0]).path)
            assert row_count == 5 and path.is_relative_to(
                urlparse(get_checkpoint_dir(spark)).path
            )
        assert not path.exists() and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_sandbox_isolates_arbitrary_table_names(spark, awkward_folder):
    sandbox = Sandbox(TableFolder(spark, str(awkward_folder)))
    names = ["default.t", "default_t", "Default_T", "a.b.c", "x`; DROP TABLE y", ""]
    for row_count, name in enumerate(names):
        sandbox.table(name).create_from(spark.range(row_count))
    assert [sandbox.read(name).count() for name in names] == list(range(len(names)))
    assert len(sandbox.list_tables()) == len(names)
