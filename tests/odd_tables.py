"""Small test tables covering nulls, ties, duplicates and boundary cases. All data is synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np

from tests.helpers import table, write

LAST_DAY = datetime(2011, 12, 9, 23, 59)

# Days before LAST_DAY, at and around the boundaries of the spend and churn label windows.
AGES = (0, 0, 1, 88, 89, 90, 91, 178, 179, 180, 181, 300, 301, 700)


def random_distributor_id(rng: random.Random) -> str:
    """Return a random distributor ID, skewed so that one hot key gets about a third of the rows."""
    return "7001" if rng.random() < 1 / 3 else str(rng.randrange(9960, 10030))


def random_timestamp(rng: random.Random) -> datetime | None:
    age = timedelta(days=rng.choice(AGES), minutes=rng.choice((0, 1439)))
    return None if rng.random() < 0.1 else LAST_DAY - age


def make_sheet_rows(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    rows = [
        (
            maybe_edge_case(
                str(rng.randrange(500, 520)),
                None,
                "C501",
                "c502",
                " C503",
                "9" * 20,
                "9" * 21,
            ),
            maybe_edge_case(
                rng.choice(("77010A", "77010a", "22001", "M", "é1", "É1")),
                None,
                "𝔘" * 20,
                "x" * 21,
            ),
            maybe_edge_case(
                "Mug",
                None,
                "",
                "\t Mug\N{NO-BREAK SPACE}\n",
                "\N{IDEOGRAPHIC SPACE}",
                " " + "𝔘" * 254 + " end",
            ),
            maybe_edge_case(rng.randrange(1, 9), None, 0, -3, 2**31 - 1),
            random_timestamp(rng),
            maybe_edge_case(
                rng.choice((1.005, 0.002, 2.675, 5.0)),
                None,
                0.0,
                -1.0,
                math.nan,
                math.inf,
                99999999.995,
                1e300,
            ),
            maybe_edge_case(
                random_distributor_id(rng),
                None,
                "",
                " ",
                "\N{EM SPACE}7001\t",
                "8" * 21,
            ),
            maybe_edge_case(
                rng.choice(("Norland", "norland", "Île")), None, "y" * 100, "y" * 101
            ),
        )
        for _ in range(count)
    ]
    return [*rows, *rows[:30], ("1", "P", "Pen", 1, None, 1.0, "undated", None)]


def make_line_rows(count: int = 300) -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (
            rng.choice((None, "", "10", "9", "9 ", *map(str, range(600, 606)))),
            random_distributor_id(rng),
            rng.choice(
                (None, "", "77010A", "77010a", "77011", " 77010", "M", "é1", "É1", "e1")
            ),
            "Mug",
            rng.choice((1, 2, 2, 3, 7, 0, -1)),
            random_timestamp(rng),
            Decimal(rng.choice(("0.00", "0.01", "5.00", "5.00", "19.99"))),
            rng.choice((None, "Norland")),
        )
        for _ in range(count)
    ]
    rows += [
        *rows[:20],
        (None, "undated", None, "", 1, None, Decimal("99999999.99"), None),
    ]
    return [(3 * i + 1, *row) for i, row in enumerate(rows)]


def make_distributor_rows() -> list[tuple]:
    choice = random.Random(4).choice
    return [
        (
            str(distributor_id),
            choice((None, "Norland", "norland", "Île", "Zed", "Ay", "Bee")),
            choice((None, date(2008, 1, 1), date(2011, 9, 1))),
            choice((None, date(2009, 1, 1), date(2012, 1, 1))),
            choice((None, 0, 4)),
            choice((None, Decimal("0.00"), Decimal("12.34"))),
            choice((None, datetime(2009, 1, 1, tzinfo=UTC))),
        )
        for distributor_id in (7001, *range(9970, 10040))
    ]


def make_feed_rows() -> list[tuple]:
    def to_csv_field(value) -> str:
        return (
            ""
            if value is None
            else f'"{value}"' if isinstance(value, str) else str(value)
        )

    later_rows = [
        (*row[:4], row[4] and row[4] + timedelta(days=30), *row[5:])
        for row in make_sheet_rows(6, 20)
    ]
    existing_invoice_rows = [
        (row[1], "77010A", "Mug", 1, row[6], 2.0, row[2], None)
        for row in make_line_rows()[:25]
    ]
    payloads = [
        ",".join(map(to_csv_field, row))
        for row in make_sheet_rows(5, 60) + later_rows + existing_invoice_rows
    ]
    payloads += [
        None,
        "",
        "1,2,3",
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    ]
    return [
        (i % 97, datetime(2012, 1, 1, tzinfo=UTC), payload)
        for i, payload in enumerate(payloads)
    ]


def make_model_rows(count: int = 400, seed: int = 7) -> list[tuple]:
    """Generate model inputs with identical features in a third of rows, a constant feature and a few missing values."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(count, 11)).round(2)
    features[:, 0] = rng.integers(1, 8, count)
    features[:, 7] = 0.1
    features[:, 9:] = rng.integers(1, 6, (count, 2))
    features[::3] = features[0]
    log_odds = (
        1.5 * features[:, 1]
        - 2 * features[:, 2] * features[:, 3]
        + 0.4 * (4 - features[:, 0])
    )
    labels = rng.random(count) < 1 / (1 + np.exp(-log_odds))
    rows = [
        [str(9900 + i), "train" if i % 5 else "test", *values, int(label)]
        for i, (values, label) in enumerate(zip(features.tolist(), labels))
    ]
    for i, missing_value in (
        (1, None),
        (2, math.nan),
        (4, math.inf),
        (5, None),
        (10, math.nan),
        (20, -math.inf),
    ):
        rows[i][3] = missing_value
    return list(map(tuple, rows))


def scored_rows() -> list[tuple]:
    rng = random.Random(8)

    def make_trial_rows(name, scores, labels=(0, 1), predictions=(0, 1)):
        column_choices = range(5), labels, scores, predictions
        return [(name, str(i), *map(rng.choice, column_choices)) for i in range(90)]

    baseline_rows = [
        (*row[:4], row[4] + row[3] / 2, row[5])
        for row in make_trial_rows("fine", [rng.random() for _ in range(70)])
    ]
    return [
        *baseline_rows,
        *(("Twin", *row[1:]) for row in baseline_rows),
        *make_trial_rows("tied", (0.0, 0.5, 1.0, None, math.nan, math.inf, -math.inf))
        * 2,
        *make_trial_rows("unscored", (None, math.nan)),
        *make_trial_rows("timid", (0.1, 0.2), predictions=(0,)),
        *make_trial_rows("one label", (0.3, 0.7), labels=(1,)),
    ]


def make_tree_rows(count: int = 4) -> list[tuple]:
    """Generate trees with features repeated along a path, thresholds equal to feature values and most features unused."""
    rng = random.Random(9)
    return [
        (
            10 * (count - i),
            rng.choices((0, 1, 1, 2, 9, 10), k=15),
            rng.choices((0.0, 1.0, 2.0, 3.0), k=15),
            [rng.uniform(-1, 1.5) for _ in range(16)],
            rng.choices((1, 5, 400), k=16),
        )
        for i in range(count)
    ]


def write_all_tables(folder) -> str:
    year_two = table("sheet_year_two", make_sheet_rows(2) + make_sheet_rows(1)[:40])
    write(folder, "sheet_year_one", make_sheet_rows(1))
    write(folder, "sheet_year_two", year_two.select(year_two.column_names[::-1]))
    write(folder, "order_lines", make_line_rows())
    write(folder, "distributors", make_distributor_rows())
    write(folder, "line_feed", make_feed_rows())
    write(folder, "model_inputs", make_model_rows())
    write(folder, "scored_rows", scored_rows())
    return write(folder, "saved_trees", make_tree_rows())
