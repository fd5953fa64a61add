"""Run a user-defined processing step over all pending batches, with per-batch failure isolation.

A step transforms source rows, including `batch_no`, into target rows and must preserve the item and batch columns. It
receives many batches at once, so any aggregation must group by batch. It can fail a batch in three ways:

* by flagging any of the batch's rows with `fail_batch_where`, which needs no extra pass;
* by reporting the failure in its response, if it is a `ReportingStep`, which also needs no extra pass;
* by raising. The step is then retried concurrently on subsets of the batches until the failing ones are isolated. That
  takes at most about one extra run per batch. If the step raises the same error on empty input, all batches fail.

Storage and cluster failures are not attributed to a batch. They abort the whole run, and no error is recorded.
"""

import logging
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from loadledger.schemas import ITEM
from loadledger.scratch import Scratch

log = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]

STEP_ERROR = "_step_error"
REJECTED = "Rejected by the step"
STEP_RESPONSE_SCHEMA = "batch_no long, answer string, error string"
MAX_CONCURRENT_ATTEMPTS = 8
# Up to this many suspect batches are retried individually. Larger sets are bisected as long as one half succeeds.
SUSPECT_BATCH_THRESHOLD = 32
# Spark, Hadoop and OS error messages that indicate a storage or cluster failure.
CLUSTER_FAULT_PATTERN = re.compile(
    "No space left on device|Disk quota exceeded|QuotaExceededException|DiskErrorException|Read-only file system"
    "|Input/output error|Mkdirs failed|SafeModeException|ExecutorLostFailure|FetchFailed|Py4JNetworkError"
    r"|SparkContext (was|has been) shut ?down|stopped SparkContext|SPARK_JOB_CANCELLED|Job \d+ cancelled"
)
# SQLSTATE class for data exceptions, such as an invalid cast. Their messages include the offending value.
DATA_EXCEPTION_SQLSTATE_CLASS = "22"


@dataclass(frozen=True)
class ReportingStep:
    """A step that receives batch metadata and reports a result for each batch.

    `function` takes the rows and a DataFrame of all batches, including empty ones, with `batch_no`, `item_count` and
    `database_name`. It returns the target rows and a DataFrame of `batch_no`, `success` and `result_text`.
    """

    function: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class ValidationStep:
    """A deterministic step that only flags rows with `fail_batch_where` and otherwise leaves them unchanged.

    Its output doesn't need staging. Batches are validated using only the columns that the check reads, and those that
    pass are written once, directly to the target.
    """

    function: Step

    def __call__(self, rows: DataFrame) -> DataFrame:
        return _with_error_column(self.function(rows))

    def objections(self, rows: DataFrame) -> DataFrame:
        """Return the item, batch number and error of each row that fails validation."""
        return (
            self(rows)
            .filter(isnotnull(STEP_ERROR))
            .select(ITEM, "batch_no", STEP_ERROR)
        )

    def let_through(self, rows: DataFrame) -> DataFrame:
        """Pass through the rows of validated batches. The write raises if an invalid row arrived after validation."""
        # Referencing batch_no also prevents Spark from evaluating this before other batches are filtered out.
        batch_changed_error = raise_error(
            format_string(
                "Batch %d has changed since it was checked: %s", "batch_no", STEP_ERROR
            )
        )
        return (
            self(rows)
            .withColumn(
                ITEM, when(isnull(STEP_ERROR), col(ITEM)).otherwise(batch_changed_error)
            )
            .drop(STEP_ERROR)
        )


def fail_batch_where(
    rows: DataFrame, condition: Column, message: Column | str
) -> DataFrame:
    """Within a step, flag the rows matching `condition` so that their batches fail. Existing errors are preserved."""
    existing_error_columns = [STEP_ERROR] if STEP_ERROR in rows.columns else []
    reason = coalesce(lit(message), lit(REJECTED))
    return rows.withColumn(
        STEP_ERROR, coalesce(*existing_error_columns, when(condition, reason))
    )


def apply_step_or_raise(step: Step | None, rows: DataFrame) -> DataFrame:
    """Apply a step in a repair job. Repairs have no per-batch isolation, so a flagged row makes the whole job raise."""
    output_df = step(rows) if step else rows
    if STEP_ERROR not in output_df.columns:
        return output_df
    return output_df.filter(
        isnull(assert_true(isnull(STEP_ERROR), col(STEP_ERROR)))
    ).drop(STEP_ERROR)


def describe_error(error: BaseException) -> str:
    """Format an exception with its full chain of causes."""
    cause = f"\nCaused by {describe_error(error.__cause__)}" if error.__cause__ else ""
    return f"{type(error).__name__}: {error}{cause}"


def describe_user_error_or_raise(error: Exception) -> str:
    """Format an exception from user code as a batch error message. Re-raise storage and cluster failures."""
    if CLUSTER_FAULT_PATTERN.search(
        message := describe_error(error)
    ) and not _is_data_exception(error):
        raise error
    return message


def _with_error_column(df: DataFrame) -> DataFrame:
    error_column = (col(STEP_ERROR) if STEP_ERROR in df.columns else lit(None)).cast(
        "string"
    )
    return df.withColumns(
        {ITEM: col(ITEM), "batch_no": col("batch_no"), STEP_ERROR: error_column}
    )


def _is_data_exception(error: BaseException | None) -> bool:
    if isinstance(error, PySparkException) and (error.getSqlState() or "").startswith(
        DATA_EXCEPTION_SQLSTATE_CLASS
    ):
        return True
    return error is not None and _is_data_exception(error.__cause__)


def run_step(
    rows: DataFrame, batches_df: DataFrame, step: Step | ReportingStep, scratch: Scratch
) -> tuple[DataFrame | None, DataFrame]:
    """Run a step and stage its output, so that no row is written to a target until its whole batch has succeeded.

    Returns the staged output (None if the step raised on every batch) and a results DataFrame with any number of rows
    per batch, each holding an `answer`, an `error` or a `row_count`.
    """
    runner = _StepAttemptRunner(step, scratch)
    if error := runner.run(rows, batches_df):
        log.warning(
            "The step raised, so the batches to blame are searched for: %s", error
        )
        runner.isolate(rows, scratch.stage(batches_df), error)
    spark = rows.sparkSession
    responses_df = spark.read.schema(STEP_RESPONSE_SCHEMA).parquet(*runner.answer_paths)
    if not runner.output_paths:
        return None, responses_df.withColumn("row_count", lit(0))
    output_df = spark.read.schema(runner.schema).parquet(*runner.output_paths)
    # Pre-aggregate with a count, because taking the min of the error strings directly would make Spark sort all rows.
    counts_df = output_df.groupBy("batch_no", col(STEP_ERROR).alias("error")).agg(
        count("*").alias("row_count")
    )
    return output_df.drop(STEP_ERROR), counts_df.unionByName(
        responses_df, allowMissingColumns=True
    )


class _StepAttemptRunner:
    """Runs a step on subsets of batches, writing outputs, responses and errors to scratch space."""

    def __init__(self, step: Step | ReportingStep, scratch: Scratch):
        self._step, self._scratch = step, scratch
        self.schema = None
        self.output_paths = []
        self.answer_paths = []

    def run(self, rows: DataFrame, batches_df: DataFrame) -> str | None:
        """Run the step and stage its output. Return the error message if it raises, otherwise None."""
        is_reporting_step = isinstance(self._step, ReportingStep)
        try:
            output_df, responses_df = (
                self._step.function(rows, batches_df)
                if is_reporting_step
                else (self._step(rows), None)
            )
            output_df = _with_error_column(output_df)
            output_path = self._write(output_df)
            if is_reporting_step:
                result_text = col("result_text").cast("string")
                error = when(col("success"), None).otherwise(
                    coalesce(result_text, lit(REJECTED))
                )
                self._note(responses_df, when(col("success"), result_text), error)
        except AnalysisException:
            # The step doesn't match the source schema, or drops the item or batch column. Neither is batch-specific.
            raise
        except Exception as exc:
            return describe_user_error_or_raise(exc)
        self.schema = output_df.schema
        self.output_paths.append(output_path)
        return None

    def isolate(self, rows: DataFrame, batches_df: DataFrame, error: str) -> None:
        """Identify the batches that make the step raise `error`, and stage the output of all others."""
        # Stage the rows sorted by batch, so that each retry reads only the files of its own batches. If the source
        # itself is unreadable, this also raises and aborts the run.
        rows = self._scratch.stage(
            rows.hint("rebalance", "batch_no").sortWithinPartitions("batch_no")
        )
        suspect_batches = sorted(
            row.batch_no for row in batches_df.select("batch_no").collect()
        )
        if (
            len(suspect_batches) <= 1
            or _StepAttemptRunner(self._step, self._scratch).run(
                rows.limit(0), batches_df.limit(0)
            )
            == error
        ):
            self._note(batches_df, None, error)
            return

        def attempt_fails(batch_numbers: list[int]) -> bool:
            batch_filter = col("batch_no").between(batch_numbers[0], batch_numbers[-1])
            attempt_error = self.run(
                rows.filter(batch_filter), batches_df.filter(batch_filter)
            )
            if attempt_error and len(batch_numbers) == 1:
                self._note(batches_df.filter(batch_filter), None, attempt_error)
            return bool(attempt_error)

        def retry_groups(groups: list[list[int]]) -> list[list[int]]:
            with ThreadPoolExecutor(MAX_CONCURRENT_ATTEMPTS) as pool:
                outcomes = pool.map(
                    inheritable_thread_target(rows.sparkSession)(attempt_fails), groups
                )
                return [group for group, failed in zip(groups, outcomes) if failed]

        while len(suspect_batches) > SUSPECT_BATCH_THRESHOLD:
            failed_groups = retry_groups(
                [
                    suspect_batches[: len(suspect_batches) // 2],
                    suspect_batches[len(suspect_batches) // 2 :],
                ]
            )
            if len(failed_groups) == 2:
                break
            suspect_batches = failed_groups[0] if failed_groups else []
        retry_groups([[batch_no] for batch_no in suspect_batches])

    def _note(
        self, batches_df: DataFrame, response: Column | None, error: Column | str
    ) -> None:
        result_columns = [
            lit(value).cast("string").alias(name)
            for name, value in {"answer": response, "error": error}.items()
        ]
        self.answer_paths.append(
            self._write(
                batches_df.select(col("batch_no").cast("long"), *result_columns)
            )
        )

    def _write(self, rows: DataFrame) -> str:
        path = self._scratch.new_path()
        rows.write.parquet(path)
        return path
