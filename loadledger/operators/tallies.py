"""Ledger counts and sums that can be maintained incrementally from the change feed alone."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from loadledger.functions.states import dashboard_status
from loadledger.functions.times import utc_date
from loadledger.operators.change_feed import (
    CHANGE_KEY,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    has_change_type,
)
from loadledger.operators.reports import RECORD_TOTALS


@dataclass(frozen=True)
class SummarySpec:
    """A summary with a `record_count` and `totals` per group. `derive` defines keys that aren't ledger columns."""

    keys: Sequence[str]
    derive: Callable[[], dict[str, Column]]
    totals: Mapping[str, str] = field(default_factory=dict)

    def of_snapshot(self, ledger: DataFrame) -> DataFrame:
        """Compute the summary from a full ledger snapshot."""
        return self.add_up(
            ledger.withColumns(self.derive()).select(
                *self.keys, *self._weighted(lit(1))
            )
        )

    def deltas(self, changes: DataFrame) -> DataFrame:
        """Return a signed delta per change: inserts and postimages add, deletes and preimages subtract."""
        weight = when(has_change_type(INSERT, POSTIMAGE), 1).when(
            has_change_type(DELETE, PREIMAGE), -1
        )
        valid_changes = changes.filter(weight.isNotNull()).withColumns(self.derive())
        return valid_changes.select(*CHANGE_KEY, *self.keys, *self._weighted(weight))

    def add_up(self, df: DataFrame) -> DataFrame:
        """Sum summary rows and deltas per group, dropping groups whose measures all net to zero.

        A group with a zero count is kept while any total is nonzero, because the offsetting change may arrive later.
        """
        measures = ["record_count", *self.totals]
        aggregated = df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        return aggregated.filter(" OR ".join(f"{name} != 0" for name in measures))

    def _weighted(self, weight: Column) -> list[Column]:
        totals = [
            (weight * coalesce(column, lit(0))).alias(name)
            for name, column in self.totals.items()
        ]
        return [weight.cast("long").alias("record_count"), *totals]


DAILY_SUMMARY = SummarySpec(
    keys=["audit_date", "processed_flag", "run_status"],
    derive=lambda: {"audit_date": utc_date("create_ts")},
    totals=RECORD_TOTALS,
)
BATCH_STATUS = SummarySpec(
    keys=["batch_no", "status"], derive=lambda: {"status": dashboard_status()}
)
