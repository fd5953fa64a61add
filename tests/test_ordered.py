"""Test that row numbers and running aggregates match a sequential computation, regardless of partitioning."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from loadledger.operators.ordered import (
    SLICE_COLUMN,
    OrderedRows,
    max_before,
    min_before,
    add_row_numbers,
    sum_before,
)
from tests.builders import make_df, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@given(
    names=st.lists(st.text(max_size=4), unique=True, min_size=20, max_size=80),
    partitions=st.integers(1, 5),
)
@example(names=[], partitions=1)
@example(names=["📦", "\uffff", "a ", "a", "A", ""], partitions=3)
def test_rows_are_numbered_in_code_point_order(spark, names, partitions):
    df = make_df(spark, "name string", [(name,) for name in names]).repartition(
        partitions
    )
    numbered_df = add_row_numbers(df, ["name"], "position", first=-2)
    assert values(numbered_df, "position", "name") == list(
        enumerate(sorted(names), start=-2)
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "hot", "hot", "hot", "rare"]),
            st.none() | st.integers(-9, 9),
        ),
        min_size=30,
        max_size=90,
    )
)
@example([])
def test_running_aggregates_span_slices_and_reset_per_group(spark, pairs):
    rows = [(position, group, value) for position, (group, value) in enumerate(pairs)]
    ordered = OrderedRows.of(
        make_df(spark, "place int, group string, value int", rows),
        [desc("place")],
        by=["group"],
    )
    result_df = ordered.running(
        total=sum_before("value"), low=min_before("value"), high=max_before("value")
    ).rows

    def compute_expected(position, group):
        preceding = [
            value
            for index, key, value in rows
            if index > position and key == group and value is not None
        ]
        return (
            position,
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )

    assert values(result_df, "place", "total", "low", "high") == [
        compute_expected(position, group) for position, group, _ in rows
    ]


def test_skewed_group_is_distributed_across_slices(spark):
    df = spark.range(9000).select(
        "id", when(col("id") % 10 != 0, 0).otherwise(col("id")).alias("group")
    )
    slice_sizes = values(
        OrderedRows.of(df, ["id"], by=["group"]).sliced.groupBy(SLICE_COLUMN).count(),
        "count",
    )
    assert max(slice_sizes) < 9000 / 4
