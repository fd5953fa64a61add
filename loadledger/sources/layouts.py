"""Partition layouts for stored tables. A change rewrites only the affected partitions."""

from dataclasses import dataclass

from loadledger.functions.quoting import quote_part
from loadledger.functions.times import utc_date_sql

IDS_PER_BLOCK = 1 << 18


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partition column: either a data column or a hidden column derived from `expression`.

    `rises_with` names a column with which the partition value increases monotonically, so that the column's maximum
    is in the highest-numbered partition.
    """

    column: str
    expression: str | None = None
    most_partitions: int | None = None
    rises_with: str | None = None

    def may_exceed(self, num_partitions: int) -> bool:
        """Return whether this layout can produce more than `num_partitions` partitions."""
        return self.most_partitions is None or self.most_partitions > num_partitions


BY_BATCH = PartitionLayout("batch_no")


def by_creation_date(ids_per_partition: int) -> PartitionLayout:
    """Partition a ledger by UTC creation date, falling back to audit id ranges for rows without one."""
    fallback_sql = f"concat('undated-', audit_id div {ids_per_partition})"
    return PartitionLayout(
        "create_date", f"coalesce(string({utc_date_sql('create_ts')}), {fallback_sql})"
    )


def by_period(column: str, days: int) -> PartitionLayout:
    """Partition by `days`-day periods of a timestamp column, for tables too small for daily partitions."""
    return PartitionLayout(
        f"{column}_period", f"unix_date({utc_date_sql(column)}) div {days}"
    )


def by_range(column: str, size: int) -> PartitionLayout:
    """Partition an increasing column into ranges of `size` values, so that new data leaves earlier ranges untouched."""
    return PartitionLayout(
        f"range_of_{column}", f"{column} div {size}", rises_with=column
    )


def by_id_block(column: str, num_partitions: int) -> PartitionLayout:
    """Partition by blocks of consecutive ids, so that changes to recent ids affect few partitions."""
    return PartitionLayout(
        "id_block",
        f"pmod({column} div {IDS_PER_BLOCK}, {num_partitions})",
        num_partitions,
    )


def by_key_hash(column: str, num_partitions: int) -> PartitionLayout:
    """Hash-partition evenly by key, for keys whose order is unrelated to when they are updated."""
    return PartitionLayout(
        "key_bucket",
        f"pmod(xxhash64({quote_part(column)}), {num_partitions})",
        num_partitions,
    )
