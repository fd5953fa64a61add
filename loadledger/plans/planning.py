"""Plan the batches of an audited load, and cache results shared when loading one source into several targets."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from loadledger.operators.batching import fill_batches
from loadledger.operators.keyed import count_per_key
from loadledger.operators.registration import (
    IS_OPEN,
    get_item_states,
    filter_open_items,
)
from loadledger.schemas import ITEM
from loadledger.scratch import Scratch


@dataclass(frozen=True)
class BatchPlan:
    """Batch assignments for a ledger's open items.

    Attributes:
        items: each item's batch_no, source_count and is_new, and its position among the previously unbatched items.
        size: the number of items.
        new_items: the number of items not yet in the ledger.
        share: the fraction of source rows with a non-null item that the plan covers; None if there are no such rows.
    """

    items: DataFrame
    size: int
    new_items: int
    share: float | None


def plan_items(
    states: DataFrame, batch_size: int, max_batch_no: int, scratch: Scratch
) -> BatchPlan:
    """Stage the open items from `get_item_states`, assigning unbatched ones to new batches after `max_batch_no`."""
    open_fraction_expr = try_divide(
        F.sum(when(expr(IS_OPEN), col("source_count"))), F.sum("source_count")
    )
    states, (open_fraction,) = scratch.stage_measures(
        states.drop("last_audit_id"), open_fraction_expr, keep=IS_OPEN
    )
    planned = fill_batches(filter_open_items(states), batch_size, after=max_batch_no)
    planned, (item_count, new_item_count) = scratch.stage_measures(
        planned, count("*"), count_if("is_new")
    )
    return BatchPlan(planned, item_count, new_item_count, open_fraction)


class SharedSourceCache:
    """Results computed once from a source and reused for all of a run's targets, staged in its scratch space."""

    def __init__(self, source: DataFrame, batch_size: int, scratch: Scratch):
        self._batch_size = batch_size
        self._scratch = scratch
        self._counts = scratch.stage(
            count_per_key(ITEM, source_count=source.filter(isnotnull(ITEM)))
        )
        self._first_plan: BatchPlan | None = None
        self._untracked: DataFrame | None = None

    def plan(
        self, ledger: DataFrame, ledger_count: int, max_batch_no: int, scratch: Scratch
    ) -> BatchPlan:
        """Return the plan for a ledger of `ledger_count` rows. Empty ledgers share one plan, offset by `max_batch_no`."""
        states = get_item_states(self._counts, ledger, counted=True)
        if ledger_count:
            return plan_items(states, self._batch_size, max_batch_no, scratch)
        if self._first_plan is None:
            self._first_plan = plan_items(states, self._batch_size, 0, self._scratch)
        renumbered = self._first_plan.items.withColumn(
            "batch_no", col("batch_no") + max_batch_no
        )
        return replace(self._first_plan, items=renumbered)

    def untracked(self, df: DataFrame) -> DataFrame:
        """Return the source rows with a null item. The first call stages them from `df`, which must contain them all."""
        if self._untracked is None:
            self._untracked = self._scratch.stage(df.filter(isnull(ITEM)))
        return self._untracked
