"""Small synthetic stock tables covering edge cases: nulls, ties, duplicates, hot keys and boundary values."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadledger import ITEM
from loadledger.queries.stock import NOW
from loadledger.schemas import JOB_CONFIG_KEY
from tests.comparison import get_data_dir

ID_GAP = 50_000
MICROSECOND = timedelta(microseconds=1)
TIME_BOUNDARIES = [
    NOW,
    NOW - timedelta(minutes=1),
    NOW - timedelta(minutes=30),
    NOW - timedelta(hours=1),
    NOW - timedelta(days=30),
    datetime(2025, 3, 1, 4, 30, tzinfo=UTC),
    *(
        datetime(2025, 1, 6, tzinfo=UTC) + timedelta(weeks=weeks)
        for weeks in (-3, 0, 2, 3, 4, 6, 9)
    ),
]
BOUNDARY_TIMESTAMPS = [
    boundary + MICROSECOND * offset
    for boundary in TIME_BOUNDARIES
    for offset in (-1, 0, 1)
]
EDGE_CASE_ITEMS = [
    "",
    "a",
    "A",
    "a ",
    "it's",
    "x/y=z",
    "\uffff",
    "📦",
    "é" * 255,
    "é" * 256,
]
TABLE_NAMES = ["source_records", "final_target", "Final_Target", "staging_target", "t "]
TABLE_NAMES += [f"lake.x.t{i}" for i in range(60)]
ERROR_MESSAGES = [
    None,
    "",
    "\nsecond",
    "Disk 7 full",
    "disk  19\tFULL \r\nat x",
    "É 1.5",
    "📦" * 4001,
]
NOTEBOOK_LINES = [
    'dbutils.widgets.text("db", "Lake")',
    "dbutils.widgets.dropdown(\n  'db' , 'other', [])",
    '# dbutils.widgets.combobox("empty", "")',
    'dbutils.widgets.multiselect("loop", "{db}")',
    "getArgument('price', '$1\\\\')",
    'dbutils.widgets.get("db")',
    'dbutils.widgets.get( "Only fetched")',
    'spark.table(f"{db}.x.t1")',
    "spark.read.load('/{loop}/{price}/{loop}')",
    "SELECT 1 FROM {empty}.t2",
    "xFROM nothing from nowhere",
    "éFROM\r\n lake.x.T2",
    'rows.write.saveAsTable(f"{db}.x.t1")',
    "rows.write.save('/{loop}/{price}/{loop}')",
    "INSERT INTO {empty}.t2",
    "MERGE  INTO LAKE.x.t2",
    "EMERGE INTO lake.x.t3 REINSERT INTO lake.x.t3",
    "INSERT INTO {{db}}",
]


def write_edge_case_tables(output_dir: Path, seed: int, rows: int) -> Path:
    """Write all stock tables to `output_dir`. `rows` is the approximate row count of the larger tables."""
    generator = _EdgeCaseDataGenerator(random.Random(seed), rows)
    for name, records in generator.tables().items():
        schema = pq.read_schema(get_data_dir("sf0.001") / f"{name}.parquet")
        generator.random.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records if rows else [], schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


class _EdgeCaseDataGenerator:
    def __init__(self, source: random.Random, rows: int):
        self.random = source
        self.rows = rows

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def time(self) -> datetime | None:
        return self.pick(None, None, None, *BOUNDARY_TIMESTAMPS)

    def item(self) -> str:
        return self.pick(
            "hot",
            "hot",
            self.pick(*EDGE_CASE_ITEMS),
            *[f"item-{self.random.randint(0, self.rows)}"] * 4,
        )

    def repeated(self, records: list[dict]) -> list[dict]:
        return records + records[::7]

    def stock_values(self) -> dict:
        return {
            "depot": self.pick(None, "north", "North", ""),
            "quantity": -1 if self.random.random() < 0.02 else self.pick(None, 0, 5),
            "amount": self.pick(None, Decimal("-0.01"), Decimal("999999999999.99")),
            "event_ts": self.time(),
        }

    def source_row(self) -> dict:
        return self.stock_values() | {
            "record_id": self.random.randint(0, 25),
            ITEM: self.item() if self.random.random() < 0.95 else None,
            "stock_id": self.pick(None, 0, 0, 0, *[self.random.randint(-3, 60)] * 5),
            "op": self.pick("I", "U", "U", "D", "D", "u", "I ", None),
            "ingest_ts": self.time(),
            "note": self.pick(None, "", "n" * 100, "n" * 99 + "!"),
            "origin": self.pick(None, {}, {"channel": "dock", "station": 1}),
            "tags": self.pick(None, [], [None], ["a", "b"], ["b", "a"]),
        }

    def loaded(self, row: dict) -> dict:
        changed_column = self.pick(
            *[None] * 9, "note", "origin", "tags", "amount", "record_id", ITEM
        )
        overrides = (
            {changed_column: self.source_row()[changed_column]}
            if changed_column
            else {}
        )
        return (
            row
            | overrides
            | {"batch_no": self.pick(None, *range(12), 40), "load_ts": self.time()}
        )

    def ledger_row(self, audit_id: int) -> dict:
        return {
            "audit_id": audit_id,
            ITEM: self.item(),
            "processed_flag": self.pick("Y", "Y", "Y", "N", "N", "N", "y", "N ", None),
            "run_status": self.pick(
                None,
                "RUNNING",
                "SUCCESS",
                "SUCCESS",
                "FAILED",
                "failed",
                "COMPLETED_WITH_ERRORS",
            ),
            "source_count": self.pick(None, -1, 0, 3, 10**12),
            "target_count": self.pick(None, 0, 3),
            "error_count": self.pick(None, -1, 0, 0, 0, 2),
            "error_message": self.pick(None, None, *ERROR_MESSAGES),
            "batch_no": self.pick(None, 0, *[self.random.randint(0, 30)] * 3),
            "notebook_name": self.pick(None, "/a", "/a", "/A", ""),
        } | {
            name: self.time()
            for name in ("job_start_time", "job_end_time", "create_ts", "update_ts")
        }

    def feed(self) -> list[dict]:
        change_types = [
            "insert",
            "update_preimage",
            "update_postimage",
            "delete",
            "INSERT",
        ]
        keys = [
            self.pick(0, *[self.random.randint(0, 90)] * 2) * ID_GAP
            for _ in range(self.rows)
        ]
        commits = {(key, self.random.randint(0, 40)) for key in keys}
        return [
            self.ledger_row(key)
            | {
                "change_type": change_type,
                "commit_version": version,
                "commit_ts": self.pick(*BOUNDARY_TIMESTAMPS),
            }
            for key, version in sorted(commits)
            for change_type in change_types
            if self.random.random() < 0.4
        ]

    def config_row(self) -> dict:
        return {
            "job_name": f"job{self.random.randint(0, 70)}",
            "src_table1": self.pick(None, *TABLE_NAMES),
            "target_table": self.pick(*TABLE_NAMES, *["lake.x.t1", "LAKE.x.t2"] * 5),
            "chg_final": self.pick(None, "CHG", "chg", "FINAL"),
            "desc_text": self.pick(None, "d" * 500, "d" * 501),
            "create_ts": self.time(),
            "update_ts": self.pick(None, NOW),
            "active_flag": self.pick("Y", "Y", "Y", "N", "y", "YY", None),
        }

    def request(self, request_id: int, values: dict) -> dict:
        payload = {
            name: value if self.random.random() < 0.8 else None
            for name, value in values.items()
        }
        named_columns = [name for name in [*values, None] if self.random.random() < 0.5]
        return payload | {"request_id": request_id, "named_columns": named_columns}

    def batch_result(self) -> dict:
        return {
            "run_id": self.random.randint(1, 3),
            "batch_no": self.random.randint(0, 10),
            "item_count": self.pick(0, 4),
            "success": self.pick(True, False),
            "result_text": self.pick(*ERROR_MESSAGES),
            "finished_ts": self.pick(NOW, NOW - MICROSECOND),
        }

    def notebooks(self) -> list[dict]:
        names = [
            "Step1_a",
            "Step01_B",
            "Step0_",
            "Step3_c",
            "Step7_d",
            "Step1234567890_e",
            "step2_f",
            "Step_g",
        ]
        folders = [*["main"] * 8, "fixed", "old"]
        files = {
            (
                f"job{self.pick(0, self.random.randint(0, 50))}",
                self.pick(*folders),
                self.pick(*names),
            )
            for _ in range(self.rows)
        }
        return [
            {
                "job_name": job,
                "folder": folder,
                "file_name": name,
                "source_text": self.pick(
                    None, "", *["\n".join(self.random.sample(NOTEBOOK_LINES, 7))] * 8
                ),
            }
            for job, folder, name in sorted(files)
        ]

    def tables(self) -> dict[str, list[dict]]:
        small_range = range(self.rows // 5)
        source = self.repeated([self.source_row() for _ in range(self.rows)])
        ledger = [self.ledger_row(key * ID_GAP) for key in range(self.rows // 2)]
        stock_job = {
            "job_name": "LOAD_STOCK",
            "src_table1": "source_records",
            "active_flag": "Y",
        }
        config = [self.config_row() for _ in small_range]
        config += [
            self.config_row() | stock_job | {"target_table": table}
            for table in [*TABLE_NAMES[:5], "staging_target"]
        ]
        duplicate_key_rows = [
            self.config_row() | {key: row[key] for key in JOB_CONFIG_KEY}
            for row in config[:40] * 2
        ]
        # Pin the types of the stock job's two targets, or its loads would be rejected. A third target has mixed types.
        target_types = {"final_target": "FINAL", "staging_target": "CHG", "t ": "CHG"}
        for row in config + duplicate_key_rows:
            if row["job_name"] == stock_job["job_name"]:
                row["chg_final"] = target_types.get(
                    row["target_table"], row["chg_final"]
                )
        config.append(config[-2] | {"chg_final": None})
        backup = [
            self.pick(
                row, row | {"error_message": ""}, self.ledger_row(row["audit_id"])
            )
            for row in ledger[20:]
        ]
        return {
            "source_records": source,
            "final_target": self.repeated(
                [self.loaded(row) for row in source if self.random.random() < 0.7]
            ),
            "staging_target": [
                self.loaded(row) | {"processed_flag": self.pick("Y", "N", "y", None)}
                for row in source
            ],
            "stock_current": [
                self.stock_values() | {"stock_id": key} for key in range(0, 80, 2)
            ],
            "audit_ledger": ledger,
            "ledger_backup": [*backup, self.ledger_row(-5)],
            "ledger_changes": self.repeated(self.feed()),
            "ledger_inserts": self.repeated(
                [self.request(i, self.ledger_row(0)) for i in small_range]
            ),
            "batch_results": self.repeated([self.batch_result() for _ in small_range]),
            "job_config": self.repeated(config + duplicate_key_rows[:20]),
            "config_inserts": self.repeated(
                [
                    self.request(*args)
                    for args in enumerate(
                        duplicate_key_rows + [self.config_row() for _ in small_range]
                    )
                ]
            ),
            "notebook_sources": self.notebooks(),
        }
