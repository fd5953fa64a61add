"""Schemas of the tables that the library owns. Sources and targets may have any columns alongside the item column."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ITEM = "edf_job_run_item_id"


def _field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


JOB_CONFIG = StructType(
    [
        _field(
            "job_name",
            StringType(),
            "Name of the job; with target_table, the key of this table",
        ),
        _field("src_table1", StringType(), "Table that the job reads"),
        _field("target_table", StringType(), "Table that the job writes"),
        _field(
            "chg_final",
            StringType(),
            "CHG for a staging target, FINAL for a permanent one",
        ),
        _field("desc_text", StringType(), "What the job is for"),
        _field("create_ts", TimestampType(), "When the row was added"),
        _field("update_ts", TimestampType(), "When the row last changed"),
        _field(
            "active_flag", StringType(), "Y if the job may run for this target, else N"
        ),
    ]
)
JOB_CONFIG_KEY = ["job_name", "target_table"]

LEDGER = StructType(
    [
        _field("audit_id", LongType(), "Key of this table; rises with registration"),
        _field(
            ITEM, StringType(), "The work item, which may be registered more than once"
        ),
        _field(
            "processed_flag",
            StringType(),
            "N while the row is pending, Y once it is finished",
        ),
        _field(
            "run_status",
            StringType(),
            "Outcome of the latest attempt; null before the first",
        ),
        _field("job_start_time", TimestampType(), "When the latest attempt began"),
        _field("job_end_time", TimestampType(), "When the row was finalized"),
        _field("source_count", LongType(), "Rows of the item in the source"),
        _field("target_count", LongType(), "Rows of the item in the target"),
        _field("error_count", LongType(), "Failed attempts so far"),
        _field("error_message", StringType(), "Why the latest failed attempt failed"),
        _field(
            "batch_no",
            LongType(),
            "Batch that loads the item; null until one is assigned",
        ),
        _field("notebook_name", StringType(), "Processing step of the latest attempt"),
        _field("create_ts", TimestampType(), "When the item was registered"),
        _field("update_ts", TimestampType(), "When the row last changed"),
    ]
)
MAX_ERROR_MESSAGE_LENGTH = 4000

LEDGER_CHANGES = StructType(
    [
        *LEDGER.fields,
        _field(
            "change_type",
            StringType(),
            "insert, update_preimage, update_postimage or delete",
        ),
        _field(
            "commit_version",
            LongType(),
            "Version of the ledger that the change belongs to",
        ),
        _field("commit_ts", TimestampType(), "When that version was committed"),
    ]
)

CONFIG_CHANGES = StructType(
    [
        *JOB_CONFIG.fields,
        _field(
            "change_type", StringType(), "insert, update_preimage or update_postimage"
        ),
        _field(
            "commit_version",
            LongType(),
            "Version of the control table that the change belongs to",
        ),
        _field("commit_ts", TimestampType(), "When that version was committed"),
        _field("request_id", LongType(), "Request that made that version"),
    ]
)

BATCH_RESULTS = StructType(
    [
        _field("run_id", LongType(), "Run that took the batch"),
        _field("batch_no", LongType(), "The batch"),
        _field("item_count", LongType(), "Pending ledger rows of the batch"),
        _field("success", BooleanType(), "Whether the batch was loaded"),
        _field("result_text", StringType(), "The answer or the error"),
        _field("finished_ts", TimestampType(), "Time of the run"),
    ]
)

BATCH_LOG = StructType(
    [
        *BATCH_RESULTS.fields,
        _field("rows_written", LongType(), "Rows that reached the target"),
    ]
)

OVERDUE_ATTEMPTS = StructType(
    [
        _field("audit_id", LongType(), "Ledger row that the attempt was for"),
        _field("started_ts", TimestampType(), "When the attempt began"),
        _field(
            "ended_ts", TimestampType(), "When it ended; null while no end is known"
        ),
    ]
)
