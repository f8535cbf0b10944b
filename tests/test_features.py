import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from ebbwatch.functions.labels import segment_name
from ebbwatch.plans import features, reports
from tests.helpers import (
    assert_same_rows,
    to_pandas_by_id,
    run_reference_query,
    read_json_document,
    sql,
    to_sorted_tuples,
    write,
)


def write_sales(source: str, sales: list[tuple]) -> str:
    rows = [
        (
            line_id,
            invoice_no,
            distributor_id,
            stock_code,
            "",
            1,
            datetime.fromisoformat(timestamp),
            Decimal(price),
            None,
        )
        for line_id, (
            distributor_id,
            invoice_no,
            stock_code,
            timestamp,
            price,
        ) in enumerate(sales)
    ]
    return write(source, "order_lines", rows)


def lines_before(source: str, cutoff_date: str):
    return sql(
        f"SELECT * FROM order_lines WHERE invoice_date < DATE '{cutoff_date}'", source
    )


def test_features_at_window_and_day_boundaries(spark, source, target):
    sales = [
        ("A", "1", "77010A", "2011-06-12 10:00", 10),
        ("A", "2", "77010a", "2011-06-13 10:00", 20),
        ("A", "3", "22001", "2011-12-09 12:50", 30),
        ("A", "4", "22002", "2011-12-09 13:00", 10),
        ("B", "5", "10001", "2011-09-11 09:00", 7),
        ("C", "6", "10001", "2011-09-10 09:00", 14),
        ("D", "7", "POST", "2011-01-01 23:59", 3),
        ("D", "7", "M", "2011-01-02 00:01", 0),
    ]
    result_df = features.distributor_features(spark, write_sales(source, sales), target)
    assert to_sorted_tuples(result_df.drop("first_order_date", "last_order_date")) == [
        ("A", 1, 4, 70, 17.5, 84.15, 60, 3, 2, 40, 20, 1, 180, 0),
        ("B", 90, 1, 7, 7, 0, 0, 1, 1, 7, 0, 0, 0, 0),
        ("C", 91, 1, 14, 14, 0, 0, 1, 1, 0, 14, -1, 0, 1),
        ("D", 342, 1, 3, 1.5, 0, 1, 2, 2, 0, 0, 0, 1, 1),
    ]
    assert (
        read_json_document(target, "run_reports/distributor_features")["snapshot_date"]
        == "2011-12-10"
    )


def test_segments_cover_all_rfm_score_combinations(spark):
    scores_df = spark.createDataFrame(
        list(product(range(1, 6), repeat=3)), "r_score int, f_score int, m_score int"
    )
    segment_counts = Counter(
        name for (name,) in scores_df.select(segment_name()).collect()
    )
    expected = {
        "Champions": 8,
        "Loyal": 37,
        "New Distributor": 20,
        "At Risk": 30,
        "Lost": 8,
        "Needs Attention": 22,
    }
    assert segment_counts == expected


@pytest.mark.parametrize("view", ["store_view", "churn.store_view"])
def test_publishing_feature_store_replaces_view(spark, small, odd, view):
    for source in (small, odd):
        features.feature_store(spark, source, view=view)
    assert_same_rows(spark.table(view), run_reference_query("feature_store", odd))


@pytest.mark.parametrize(
    ("as_of", "day"), [(None, "2011-09-11"), ("2011-06-13", "2011-06-13")]
)
def test_forward_labels_and_features_are_point_in_time_correct(spark, odd, as_of, day):
    retained_sql = f"SELECT distributor_id FROM order_lines WHERE invoice_date::DATE - DATE '{day}' BETWEEN 0 AND 89"
    past_features = run_reference_query(
        "distributor_features", order_lines=lines_before(odd, day)
    )
    expected = sql(
        f"SELECT *, DATE '{day}', (distributor_id NOT IN ({retained_sql}))::INT FROM past",
        odd,
        past=past_features,
    )
    assert_same_rows(features.forward_labeled_features(spark, odd, as_of), expected)


def test_segment_migration_compares_two_feature_store_snapshots(spark, odd):
    expected = sql(
        """
        SELECT *, round((100 * movers / sum(movers) OVER (PARTITION BY origin))::DECIMAL(18, 9), 2)
        FROM (
            SELECT coalesce(past.rfm_segment, 'None') AS origin, now.rfm_segment, count(*) AS movers, sum(now.monetary)
            FROM now LEFT JOIN past USING (distributor_id)
            GROUP BY ALL
        )
        """,
        past=run_reference_query(
            "feature_store", order_lines=lines_before(odd, "2011-09-11")
        ),
        now=run_reference_query("feature_store", odd),
    )
    assert_same_rows(reports.segment_migration(spark, odd), expected)


def test_single_month_backfill_overwrites_only_its_partition(spark, odd, target):
    features.monthly_rfm_backfill(spark, odd, target)
    files_before = set(Path(target).rglob("part-*.parquet"))
    history_df = features.monthly_rfm_backfill(
        spark, odd, target, snapshot_date="2011-10-01"
    )
    changed_files = files_before ^ set(Path(target).rglob("part-*.parquet"))
    assert {path.parent.name for path in changed_files} == {"snapshot_date=2011-10-01"}
    assert_same_rows(history_df, run_reference_query("monthly_rfm_backfill", odd))


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_rfm_scores_preserve_ties_and_stay_within_rank_tolerance(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    estimated = to_pandas_by_id(features.approx_rfm_scores(spark, source))
    exact = (
        run_reference_query("rfm_scores", source)
        .to_pandas()
        .set_index("distributor_id")
        .sort_index()
    )
    tolerance = math.ceil(len(exact) / 1000) + 1
    sort_keys = {
        "r_score": -exact.recency_days.fillna(0),
        "f_score": exact.frequency,
        "m_score": exact.monetary,
    }
    for score_col, values in sort_keys.items():
        min_rank, max_rank = (
            values.astype(float).rank(method=method).astype(int) - 1
            for method in ("min", "max")
        )
        sorted_scores = exact[score_col].sort_values().to_numpy()
        assert estimated[score_col].groupby(values).nunique().max() == 1
        assert (
            estimated[score_col]
            .between(
                *(
                    sorted_scores.take(rank, mode="clip")
                    for rank in (min_rank - tolerance, max_rank + tolerance)
                )
            )
            .all()
        )


def test_approx_distinct_counts_are_exact_when_small_and_close_when_large(
    spark, odd, source
):
    estimated_df = features.approx_distinct_features(spark, odd).drop("line_count")
    assert_same_rows(
        estimated_df,
        run_reference_query("distributor_features", odd).select(estimated_df.columns),
    )

    write_sales(
        source, [("A", str(i), f"x{i // 2}", "2011-01-01", 1) for i in range(40_000)]
    )
    [(_, line_count, invoice_count, product_count, category_count)] = to_sorted_tuples(
        features.approx_distinct_features(spark, source)
    )
    assert (line_count, category_count) == (40_000, 10)
    assert (invoice_count, product_count) == pytest.approx((40_000, 20_000), rel=0.05)
