"""Query the control table and compute its next state after inserts and upserts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadledger.functions.states import ACTIVE, PERMANENT, STAGING, is_active
from loadledger.operators.change_feed import INSERT, POSTIMAGE, PREIMAGE
from loadledger.operators.keyed import greatest_per_key, join_lookup
from loadledger.operators.ordered import OrderedRows, max_before
from loadledger.operators.requests import (
    filter_accepted,
    apply_request_defaults,
    is_column_specified,
)
from loadledger.schemas import JOB_CONFIG, JOB_CONFIG_KEY

EDITABLE_COLUMNS = ("src_table1", "chg_final", "desc_text", "active_flag")
RECENCY_ORDER_COLUMNS = (
    "update_ts",
    "create_ts",
    "active_flag",
    "chg_final",
    "src_table1",
    "desc_text",
)


def get_job_by_name(config: DataFrame, job_name: str) -> DataFrame:
    """Return all control rows for a job, including inactive ones."""
    return config.filter(col("job_name") == job_name)


def lookup_job(config: DataFrame, job_name: str, source: str) -> DataFrame:
    """Return the active control rows that allow a job to read a source. A job with no such rows must not run."""
    matching = get_job_by_name(config, job_name).filter(
        (col("src_table1") == source) & is_active()
    )
    return matching.select(
        "job_name", "src_table1", "target_table", "chg_final", "desc_text"
    )


def get_job_targets(config: DataFrame, job_name: str, source: str) -> DataFrame:
    """Return a job's active target tables with their `kind`."""
    return (
        lookup_job(config, job_name, source)
        .groupBy("target_table")
        .agg(_target_kind().alias("kind"))
    )


def _target_kind() -> Column:
    """Classify a target as staging only if all of its control rows agree, because staging targets are overwritten."""
    return when(bool_and(col("chg_final").eqNullSafe(STAGING)), STAGING).otherwise(
        PERMANENT
    )


def is_staging_target(config: DataFrame, table: str) -> bool:
    """Return whether any control row, active or not, lists the table as a staging target."""
    return not config.filter(
        (col("target_table") == table) & (col("chg_final") == STAGING)
    ).isEmpty()


def validate_config_requests(requests: DataFrame, now: datetime) -> DataFrame:
    """Build the control row for each request, with a rejection `reason` if it is invalid."""
    rows = apply_request_defaults(
        requests,
        JOB_CONFIG,
        {"active_flag": ACTIVE, "create_ts": now, "update_ts": now},
    )
    reason = when(isnull("job_name"), "missing_job_name").when(
        isnull("target_table"), "missing_target_table"
    )
    return rows.withColumn("reason", reason)


def upsert_config(config: DataFrame, requests: DataFrame, now: datetime) -> DataFrame:
    """Upsert the latest accepted request for each key, returning one control row per job and target.

    For existing rows, only the columns specified in the request are updated.
    """
    existing = greatest_per_key(config, JOB_CONFIG_KEY, RECENCY_ORDER_COLUMNS).select(
        *JOB_CONFIG_KEY, struct("*").alias("old")
    )
    latest_requests = greatest_per_key(
        filter_accepted(validate_config_requests(requests, now)),
        JOB_CONFIG_KEY,
        ["request_id"],
    )
    is_new = isnull("old")

    def merge_column(name: str, use_request: Column) -> Column:
        return when(use_request, col(name)).otherwise(col(f"old.{name}"))

    merged = {
        name: merge_column(name, is_new | is_column_specified(name))
        for name in EDITABLE_COLUMNS
    }
    merged["create_ts"] = merge_column("create_ts", is_new)
    merged["update_ts"] = merge_column("update_ts", isnotnull("request_id"))
    return (
        existing.join(latest_requests, JOB_CONFIG_KEY, "full")
        .withColumns(merged)
        .select(JOB_CONFIG.names)
    )


def build_config_change_feed(config: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the change feed that results from applying accepted requests in `commit_version` order.

    The first request for a new key inserts a row. Any other request updates its specified columns on all rows with
    that key. Requests need no sequential processing: a column's preimage comes from the last earlier request to set it.
    """
    previous_values = {
        f"earlier_{name}": max_before(
            when(
                is_column_specified(name),
                struct("commit_version", col(name).alias("value")),
            )
        )
        for name in EDITABLE_COLUMNS
    }
    ordered_requests = OrderedRows.of(
        requests, by=JOB_CONFIG_KEY, order=["commit_version"]
    )
    requests = ordered_requests.running(
        earlier_update_ts=max_before("update_ts"), **previous_values
    ).rows
    first_requests = requests.filter(isnull("earlier_update_ts"))
    inserts = first_requests.join(
        config.select(JOB_CONFIG_KEY).distinct(), JOB_CONFIG_KEY, "left_anti"
    )
    base_rows = config.withColumn("commit_version", lit(0))
    base_rows = base_rows.unionByName(inserts.select(base_rows.columns))
    updates = join_lookup(
        requests,
        base_rows.select(*JOB_CONFIG_KEY, struct("*").alias("old")),
        JOB_CONFIG_KEY,
    )

    preimage = {name: col(f"old.{name}") for name in JOB_CONFIG.names}
    for name in EDITABLE_COLUMNS:
        preimage[name] = when(isnull(f"earlier_{name}"), preimage[name]).otherwise(
            col(f"earlier_{name}.value")
        )
    postimage = preimage | {
        name: when(is_column_specified(name), col(name)).otherwise(preimage[name])
        for name in EDITABLE_COLUMNS
    }
    preimage |= {
        "update_ts": coalesce("earlier_update_ts", "old.update_ts"),
        "change_type": lit(PREIMAGE),
    }
    postimage |= {"update_ts": col("update_ts"), "change_type": lit(POSTIMAGE)}
    images = array(
        *[
            struct(*[value.alias(name) for name, value in image.items()])
            for image in (preimage, postimage)
        ]
    )
    commit_cols = ["commit_version", col("update_ts").alias("commit_ts"), "request_id"]
    updates = updates.filter("commit_version > old.commit_version").select(
        images.alias("images"), *commit_cols
    )
    insert_changes = inserts.select(
        *JOB_CONFIG.names, lit(INSERT).alias("change_type"), *commit_cols
    )
    return insert_changes.unionByName(
        updates.select(inline("images"), "commit_version", "commit_ts", "request_id")
    )


def apply_config_changes(config: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to the control table by adding its inserts and postimages and removing its preimages."""
    is_preimage = col("change_type") == PREIMAGE
    added, removed = (
        changes.filter(condition).select(config.columns)
        for condition in (~is_preimage, is_preimage)
    )
    return config.unionByName(added).exceptAll(removed)
