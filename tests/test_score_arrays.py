import numpy as np
import pyarrow as pa
from pyspark.sql.functions import posexplode
from ebbwatch.operators import score_arrays
from ebbwatch.operators.metrics import roc_auc
from ebbwatch.operators.ranking import PARTITION_ID
from ebbwatch.schemas import LABEL


def make_scored_df(spark, row_count: int, score_exprs: str):
    return spark.range(0, row_count, 1, 3).selectExpr(
        f"int(id % 3 = 0) AS {LABEL}", f"array({score_exprs}) AS score"
    )


def test_auc_of_score_arrays_matches_exploded_scores(spark):
    edge_case_expr = "array(0D, -0D, NULL, double('nan'), double('inf'), double('-inf'), 1D)[int(id % 7)]"
    for row_count in (0, 1, 3000):
        scored_df = make_scored_df(
            spark, row_count, f"sin(id) + {LABEL}, double(id % 4), 5D, {edge_case_expr}"
        )
        exploded_df = scored_df.select(LABEL, posexplode("score").alias("no", "score"))
        assert sorted(roc_auc(scored_df, ["no"]).collect()) == sorted(
            roc_auc(exploded_df, ["no"]).collect()
        )


def test_range_size_is_bounded_for_sorted_scores(spark, monkeypatch):
    monkeypatch.setattr(score_arrays, "ROWS_PER_RANGE", 1000)
    ranges = score_arrays.count_pairs_within_ranges(
        make_scored_df(spark, 20_000, "double(id), double(-id)")
    ).collect()
    assert max(row.churned_rows + row.active_rows for row in ranges) < 2000


def test_pair_count_is_exact_for_billions_of_tied_scores():
    columns = {
        LABEL: [0, 1],
        "scores": [[0.5] * 3] * 2,
        "copies": [[2 * 10**9] * 3] * 2,
    }
    pair_counts = score_arrays._count_pairs(
        pa.table({"position": [0, 0], PARTITION_ID: [0, 0], **columns})
    )
    assert pair_counts["half_wins"].to_pylist() == [36 * 10**18]
