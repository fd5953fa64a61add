"""Tables, fixed run timestamp and processing step for the warehouse stock job that the queries run."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, format_string, when

from loadledger.operators.merging import ChangeColumns
from loadledger.plans.steps import ValidationStep, fail_batch_where
from loadledger.schemas import BATCH_RESULTS, ITEM, JOB_CONFIG, LEDGER, LEDGER_CHANGES
from loadledger.sources.database import CONFIG_TABLE, LEDGER_TABLE
from loadledger.sources.folder import Sandbox, TableFolder

JOB = "LOAD_STOCK"
STEP_NAME = "/loads/stock"
BATCH_SIZE = 100
FIRST_DAY = date(2025, 1, 6)
NOW = datetime(2025, 3, 3, 6, tzinfo=UTC)

SOURCE = "source_records"
FINAL = "final_target"
STAGED = "staging_target"
CURRENT = "stock_current"
BACKUP = "ledger_backup"
CHANGE_FEED = "ledger_changes"
RESULTS = "batch_results"
NOTEBOOKS = "notebook_sources"

RECORD_KEY = "record_id"
ARRIVAL_COLUMN = "ingest_ts"
NEGATIVE_QUANTITY = "quantity < 0"
STOCK_CHANGES = ChangeColumns(
    key="stock_id",
    time="event_ts",
    operation="op",
    values=("depot", "quantity", "amount"),
    tie_breakers=(RECORD_KEY, ARRIVAL_COLUMN),
)

SOURCE_COLUMNS = (
    f"record_id bigint, {ITEM} string, stock_id bigint, op string, event_ts timestamp, ingest_ts timestamp, "
    "depot string, quantity int, amount decimal(14,2), note string, origin struct<channel:string,station:int>, "
    "tags array<string>"
)
SCHEMAS = {
    CONFIG_TABLE: JOB_CONFIG,
    LEDGER_TABLE: LEDGER,
    BACKUP: LEDGER,
    CHANGE_FEED: LEDGER_CHANGES,
    RESULTS: BATCH_RESULTS,
    SOURCE: SOURCE_COLUMNS,
    FINAL: f"{SOURCE_COLUMNS}, batch_no bigint, load_ts timestamp",
    STAGED: f"{SOURCE_COLUMNS}, batch_no bigint, load_ts timestamp, processed_flag string",
    CURRENT: "stock_id bigint, depot string, quantity int, amount decimal(14,2), event_ts timestamp",
    NOTEBOOKS: "job_name string, folder string, file_name string, source_text string",
}


@ValidationStep
def check_stock_levels(rows: DataFrame) -> DataFrame:
    """Pass rows through as the job's processing step, failing any batch that contains a negative quantity."""
    message = format_string("Negative quantity in record %d", RECORD_KEY)
    return fail_batch_where(rows, expr(NEGATIVE_QUANTITY), message)


def answer_stock_batches(
    rows: DataFrame, batches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Check for negative quantities without copying rows, reporting each batch's size or negative quantity count."""
    negative_count = count_if(expr(NEGATIVE_QUANTITY)).alias("negative")
    counts = rows.groupBy("batch_no").agg(count("*").alias("rows"), negative_count)
    success = col("negative") == 0
    success_text = format_string(
        "batch %d: %d rows for %d items", "batch_no", "rows", "item_count"
    )
    result_text = when(success, success_text).otherwise(
        format_string("%d negative quantities", "negative")
    )
    batch_stats = batches.join(counts, "batch_no", "left").fillna(
        0, ["rows", "negative"]
    )
    return rows.limit(0), batch_stats.select(
        "batch_no", success.alias("success"), result_text.alias("result_text")
    )


def tables(spark: SparkSession, data_dir: str) -> TableFolder:
    """Return a TableFolder for the stock tables in the data directory."""
    return TableFolder(spark, data_dir, SCHEMAS)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger table from the data directory."""
    return tables(spark, data_dir).read(LEDGER_TABLE)


def create_sandbox(
    spark: SparkSession, data_dir: str, *writable_tables: str
) -> Sandbox:
    """Create a sandbox over the stock tables, copying the writable ones with the layouts that the jobs would use."""
    db = Sandbox(tables(spark, data_dir))
    layouts = {
        LEDGER_TABLE: db.ledger_layout(),
        FINAL: db.target_layout(),
        CURRENT: db.keyed_layout(STOCK_CHANGES.key),
    }
    for name in writable_tables:
        db.copy(name, layouts.get(name))
    return db
