"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A job prints its result as a final line of JSON. Any tables in the result are printed first, one JSON line per row,
unless `--out` writes them to disk. Exit codes for schedulers: 0 for SUCCESS and SKIPPED, 3 for PARTIAL_SUCCESS,
and 1 for FAILED and REFUSED.
"""

import inspect
import json
import pkgutil
from argparse import ArgumentParser
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from loadledger.functions.states import (
    FAILED,
    PARTIAL_SUCCESS,
    PERMANENT,
    REFUSED,
    STAGING,
)
from loadledger.functions.times import resolve_run_time
from loadledger.operators import diagnostics, reports
from loadledger.plans import (
    finalization,
    history,
    lineage,
    loads,
    processing,
    registration,
    repairs,
    setup,
    staging,
    upkeep,
)
from loadledger.queries import all_queries
from loadledger.session import build_session
from loadledger.sources.database import BATCH_LOG_TABLE, LEDGER_TABLE, Database
from loadledger.sources.folder import Sandbox

EXIT_CODES = {FAILED: 1, REFUSED: 1, PARTIAL_SUCCESS: 3}

LEDGER_REPORTS = (
    reports.pending_batches,
    reports.batch_progress,
    reports.flag_counts,
    reports.processing_summary,
    reports.status_dashboard,
    reports.daily_audit_summary,
    reports.duration_stats,
    reports.failed_items,
    reports.latest_pending,
    reports.latest_audit_records,
    reports.top_errors,
    diagnostics.acceptance_check,
    diagnostics.error_trends,
    diagnostics.error_signatures,
    diagnostics.time_to_recovery,
    diagnostics.notebook_performance,
)
REPORTS = {
    **{report_fn.__name__: (LEDGER_TABLE, report_fn) for report_fn in LEDGER_REPORTS},
    "recent_status_summary": (
        LEDGER_TABLE,
        lambda ledger: reports.recent_status_summary(ledger, resolve_run_time()),
    ),
    "run_summary": (BATCH_LOG_TABLE, reports.run_summary),
    "batch_outcomes": (BATCH_LOG_TABLE, reports.batch_outcomes),
}


def show_report(db: Database, report: str) -> DataFrame:
    """Run a report on a database's ledger or batch log. Read-only, so it is safe to use while a job is running."""
    table, report_fn = REPORTS[report]
    return report_fn(
        db.read(db.ledger_name if table == LEDGER_TABLE else db.beside_ledger(table))
    )


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a directory of standard input tables without modifying them."""
    return all_queries()[query](spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "setup": setup.setup_control_tables,
    "inspect": setup.inspect_tables,
    "load": loads.audited_load,
    "load-all": loads.audited_load_all,
    "resume": loads.load_pending,
    "run": loads.orchestrated_run,
    "register": registration.register_items,
    "batch": upkeep.assign_batches,
    "process": processing.process_batches,
    "process-all": processing.load_job_targets,
    "answer": processing.answer_batches,
    "finalize": finalization.finalize_run,
    "cleanup": staging.cleanup_staging,
    "delete-consumed": staging.delete_processed,
    "reset": upkeep.reset_processed,
    "fail-timed-out": upkeep.fail_timed_out,
    "reload-failed": repairs.reset_and_reload,
    "replay": repairs.replay_batches,
    "load-late": repairs.load_late_rows,
    "dedupe": repairs.dedupe_target,
    "purge": upkeep.purge_expired,
    "compact": upkeep.compact_ledger,
    "compact-target": repairs.compact_target,
    "backup": history.back_up_ledger,
    "publish": history.publish_changes,
    "restore": history.restore_ledger,
    "scan-notebooks": lineage.scan_notebooks,
    "map-parameters": lineage.map_step_parameters,
    "workflows": lineage.generate_workflows,
    "report": show_report,
    "query": run_query,
}

# Job parameters exposed as CLI options. Each job's signature determines the defaults and which options are required.
OPTIONS: dict[str, dict] = {
    "job_name": {"help": "job to look up in the control table"},
    "source": {"help": "source table"},
    "target": {"help": "target table"},
    "table": {"help": "staging table"},
    "kind": {"choices": (PERMANENT, STAGING), "help": "kind of target"},
    "mode": {"help": "see the description above"},
    "batch_no": {"type": int, "help": "only this batch"},
    "batch_size": {"type": int, "help": "items per new batch"},
    "step": {
        "type": pkgutil.resolve_name,
        "help": "processing step, as module:function",
    },
    "step_name": {"help": "name of the step in the ledger"},
    "consumer": {
        "type": pkgutil.resolve_name,
        "help": "consumer of the loaded rows, as module:function",
    },
    "record_key": {"help": "column that tells an item's records apart"},
    "arrival": {"help": "column with the time at which a row reached the source"},
    "timeout_seconds": {"type": int, "help": "how long an attempt may run"},
    "retention_days": {"type": int, "help": "how long finished rows are kept"},
    "backup": {"help": "table with the ledger as it stood when the change feed began"},
    "changes": {"help": "table with the ledger's change feed"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "time to go back to, in ISO format",
    },
    "into": {"help": "table to write"},
    "names": {"nargs": "+", "help": "tables to inspect"},
    "pattern": {"help": "also inspect the tables that match this, with * for any text"},
    "notebooks": {"help": "folder with one subfolder per job"},
    "cluster_id": {"help": "cluster that is to run the notebooks"},
    "notify": {"help": "address to notify of success and failure"},
    "log": {"help": "table to append the results to, in place of the batch log"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "time of the run in ISO format, in place of the clock",
    },
    "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "query": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with one NAME.parquet per table"},
}


def build_arg_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = ArgumentParser(prog="loadledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        parameters = _get_parameters(job)
        if "db" in parameters:
            command.add_argument(
                "--database",
                required=True,
                help="database with the job's control tables",
            )
            command.add_argument(
                "--ledger",
                dest="ledger_name",
                default=LEDGER_TABLE,
                help="another ledger to use",
            )
        for parameter in (
            parameters | (_get_parameters(loads.Load) if "load" in parameters else {})
        ).values():
            if parameter.name in OPTIONS:
                required = parameter.default is parameter.empty
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
        if _holds_table(inspect.signature(job).return_annotation):
            command.add_argument(
                "--out",
                help="new folder for the result as Parquet, with a subfolder per named table",
            )
            command.add_argument(
                "--show", type=int, help="print only so many rows of a resulting table"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = vars(build_arg_parser().parse_args(argv))
    job = COMMANDS[args["command"]]
    args["spark"] = SparkSession.getActiveSession() or build_session()
    if "database" in args:
        args["db"] = Database(args["spark"], args["database"]).with_ledger(
            args["ledger_name"]
        )
    if "load" in _get_parameters(job):
        args["load"] = _call_with_matching_args(loads.Load, args)
    try:
        result = _call_with_matching_args(job, args)
        for field_path, df in _iter_dataframes(result):
            if args["out"]:
                df.write.parquet(args["out"] + field_path)
            else:
                _print_rows(
                    df if args["show"] is None else df.limit(args["show"]), field_path
                )
        if not isinstance(result, DataFrame):
            print(
                json.dumps(
                    (
                        {"rows": result}
                        if isinstance(result, int)
                        else _to_json_value(result)
                    ),
                    default=str,
                )
            )
    finally:
        Sandbox.drop_all()
    return (
        EXIT_CODES.get(getattr(result, "status", None), 0)
        if is_dataclass(result)
        else 0
    )


def _get_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(function).parameters)


def _call_with_matching_args(function: Callable, args: dict[str, object]) -> object:
    return function(
        **{name: args[name] for name in _get_parameters(function) if name in args}
    )


def _holds_table(kind: object) -> bool:
    """Check whether a type is DataFrame or nests one in its dataclass fields or type arguments."""
    nested_types = (
        [field.type for field in fields(kind)] if is_dataclass(kind) else get_args(kind)
    )
    return kind is DataFrame or any(map(_holds_table, nested_types))


def _iter_dataframes(
    value: object, field_path: str = ""
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (field path, DataFrame) for each DataFrame in a job result, recursing into dataclasses."""
    if isinstance(value, DataFrame):
        yield field_path, value
    elif is_dataclass(value):
        for field in fields(value):
            yield from _iter_dataframes(
                getattr(value, field.name), f"{field_path}/{field.name}"
            )


def _print_rows(df: DataFrame, field_path: str) -> None:
    """Print all rows as JSON lines, fetching one partition at a time. Rows are nested under `field_path`, if any."""
    row = (
        struct(struct("*").alias(field_path.lstrip("/"))) if field_path else struct("*")
    )
    for (line,) in df.select(
        to_json(row, {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _to_json_value(value: object) -> object:
    """Convert a job result for JSON serialization, omitting DataFrame fields."""
    if is_dataclass(value):
        field_values = {
            field.name: getattr(value, field.name) for field in fields(value)
        }
        return {
            name: _to_json_value(item)
            for name, item in field_values.items()
            if not isinstance(item, DataFrame)
        }
    if isinstance(value, dict):
        return {name: _to_json_value(item) for name, item in value.items()}
    return (
        [_to_json_value(item) for item in value] if isinstance(value, list) else value
    )
