"""Test report sort order, query plans and approximation error bounds, which unordered row comparisons don't cover."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadledger import ITEM
from loadledger.operators import volume
from loadledger.operators.tallies import DAILY_SUMMARY
from loadledger.plans import summaries
from loadledger.queries import all_queries, expected_sql
from loadledger.queries.stock import BACKUP, CHANGE_FEED, tables
from tests.builders import values
from tests.comparison import assert_matches_sql, get_data_dir, run_sql

QUERIES = all_queries()


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir("sf0.1")


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("pending_batches", ["batch_no"]),
        ("batch_progress", ["batch_no"]),
        ("batch_outcomes", ["run_id", "batch_no"]),
        ("daily_audit_summary", ["audit_date", "processed_flag", "run_status"]),
        ("failed_items", ["audit_id"]),
        ("latest_pending", ["audit_id"]),
        ("latest_audit_records", ["audit_id"]),
        ("top_errors", ["error_message"]),
    ],
)
def test_reports_have_expected_sort_order(spark, awkward_folder, name, keys):
    actual = QUERIES[name](spark, str(awkward_folder)).toArrow()
    expected = run_sql(awkward_folder, expected_sql()[name])
    assert actual.select(keys).to_pylist() == expected.select(keys).to_pylist()


@pytest.mark.parametrize(
    ("name", "wanted", "unwanted"),
    [
        ("pending_batches", "EqualTo(processed_flag,N)", "error_message"),
        ("latest_pending", "TakeOrderedAndProject", "Exchange"),
        ("acceptance_check", "partial_max_by", "Window"),
        ("reconcile_counts", f"ReadSchema: struct<{ITEM}:string>", "Join"),
        ("item_coverage_audit", f"ReadSchema: struct<{ITEM}:string>", "Join"),
        ("notebook_parameters", "Generate", "Exchange"),
        ("notebook_table_refs", "Generate", "Exchange"),
    ],
)
def test_query_plans_avoid_unnecessary_reads_and_shuffles(
    spark, awkward_folder, capsys, name, wanted, unwanted
):
    QUERIES[name](spark, str(awkward_folder)).explain("formatted")
    plan = capsys.readouterr().out
    assert wanted in plan and unwanted not in plan


def test_overlapping_refreshes_count_each_change_once(spark, db, awkward_folder):
    inputs = tables(spark, str(awkward_folder))
    summaries.create_summary_table(db, "summary", DAILY_SUMMARY, inputs.read(BACKUP))
    for version_filter in ["commit_version > 25", "commit_version < 30", "true"]:
        summaries.refresh_summary_table(
            db,
            "summary",
            DAILY_SUMMARY,
            inputs.read(CHANGE_FEED).filter(version_filter),
        )
    assert_matches_sql(
        summaries.read_summary_table(db, "summary"),
        awkward_folder,
        expected_sql()["refresh_daily_summary"],
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    durations_sql = """
        SELECT notebook_name, date_trunc('week', job_start_time AT TIME ZONE 'UTC')::DATE AS week_start,
            list_sort(list((epoch_us(job_end_time) - epoch_us(job_start_time)) // 1000000)) AS seconds
        FROM audit_ledger WHERE job_end_time >= job_start_time GROUP BY ALL"""
    groups = run_sql(folder, durations_sql).to_pylist()
    exact = {
        (group["notebook_name"], group["week_start"]): group["seconds"]
        for group in groups
    }
    estimates = QUERIES["approx_duration_percentiles"](spark, str(folder)).collect()
    assert {row[:2]: row.run_count for row in estimates} == {
        group: len(seconds) for group, seconds in exact.items()
    }
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.005) * row.run_count)
            max_rank = math.ceil((quantile + 0.005) * row.run_count)
            assert estimate in exact[row[:2]][max(min_rank - 1, 0) : max_rank]


def test_distinct_counts_are_within_five_percent(spark, folder):
    counts_sql = f"""
        WITH dated AS (
            SELECT *, (ingest_ts AT TIME ZONE 'UTC')::DATE AS day FROM source_records WHERE ingest_ts IS NOT NULL
        )
        SELECT day, [count(*), count(DISTINCT {ITEM}), count(DISTINCT stock_id),
            (SELECT count(DISTINCT stock_id) FROM dated w WHERE d.day - w.day BETWEEN 0 AND 6)] AS counts
        FROM dated d GROUP BY day"""
    exact = {
        row["day"]: row["counts"] for row in run_sql(folder, counts_sql).to_pylist()
    }
    estimates = QUERIES["approx_daily_distinct"](spark, str(folder)).collect()
    assert {row.ingest_date: row.row_count for row in estimates} == {
        day: counts[0] for day, counts in exact.items()
    }
    for row in estimates:
        assert list(row[2:]) == pytest.approx(
            exact[row.ingest_date][1:], rel=0.05, abs=3
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    source_df = spark.range(150_000).selectExpr(
        f"string(id) AS {ITEM}", "id", "timestamp_seconds(id * 2) AS came"
    )
    estimates = values(volume.approx_daily_distinct(source_df, "id", "came"))
    assert estimates[-1][-1] == pytest.approx(150_000, rel=0.05)
    doubled_df = volume.approx_daily_distinct(
        source_df.union(source_df).repartition(5), "id", "came"
    )
    assert values(doubled_df) == [
        (day, 2 * row_count, *counts) for day, row_count, *counts in estimates
    ]


def test_finds_heavy_hitters_among_many_infrequent_items(spark):
    item = (
        when(col("id") % 100 == 0, "spread")
        .when(col("id") < 1011, "bunched")
        .otherwise(F.hex("id"))
    )
    heavy_hitters_df = volume.find_heavy_hitters(
        spark.range(0, 100_000, 1, 8).select(item.alias(ITEM))
    )
    assert values(heavy_hitters_df) == [
        ("bunched", 1000, 100_000),
        ("spread", 1000, 100_000),
    ]
