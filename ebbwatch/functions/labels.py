"""Business rules for a distributor's churn label, status and RFM segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

CHURN_DAYS = 90

STATUS_NAMES = ("Active", "Churned")

# Inclusive recency, frequency and monetary score ranges for each segment. The first match applies.
SEGMENT_RANGES = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "Loyal": ((3, 5), (3, 5), (1, 5)),
    "New Distributor": ((4, 5), (1, 2), (1, 5)),
    "At Risk": ((1, 2), (3, 5), (1, 5)),
    "Lost": ((1, 2), (1, 2), (1, 2)),
    "Needs Attention": ((1, 5), (1, 5), (1, 5)),
}

SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def churn_label(recency_days: Column) -> Column:
    """Return 1 if the last order was more than 90 days ago, otherwise 0 (including when recency is null)."""
    return when(recency_days > CHURN_DAYS, 1).otherwise(0)


def status_name(label: Column) -> Column:
    """Map label 0 to 'Active' and label 1 to 'Churned'."""
    return when(label == 1, STATUS_NAMES[1]).otherwise(STATUS_NAMES[0])


def segment_name() -> Column:
    """Derive the segment name from the three RFM score columns."""
    branches = []
    for segment, ranges in SEGMENT_RANGES.items():
        conditions = (
            f"{score} BETWEEN {low} AND {high}"
            for score, (low, high) in zip(SCORE_COLUMNS, ranges)
        )
        branches.append(f"WHEN {' AND '.join(conditions)} THEN '{segment}'")
    return expr(f"CASE {' '.join(branches)} END")
