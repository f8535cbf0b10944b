"""Each invoice, order and distributor is shuffled as a single row unless the group is too large."""

from datetime import datetime

import pytest

from ebbwatch.operators import features, large_groups, orders
from ebbwatch.schemas import RAW_LINE, create_small_df

NOON = datetime(2011, 1, 1, 12)

# Synthetic order lines for these tests.
SMALL_GROUP_ROWS = [
    (f"I{i % 50}", f"P{i}", "Pen", 2, NOON, 1.25, f"D{i % 10}", "X") for i in range(400)
]
LARGE_GROUP_ROWS = [
    (
        None,
        f"{i % 9000}p" if i % 7 else None,
        " Pad" * (i % 2),
        1 + i % 13,
        None,
        0.07,
        "big",
        None,
    )
    for i in range(4 * large_groups.LARGE_GROUP_ROWS)
]


@pytest.mark.parametrize("operator", [orders.order_summary, features.product_diversity])
def test_distinct_products_are_counted_in_one_shuffle(spark, capsys, operator):
    operator(
        orders.to_sales(
            create_small_df(spark, SMALL_GROUP_ROWS, RAW_LINE).repartition(3)
        )
    ).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
