"""Tests for the physical plan properties that jobs depend on at scale."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from ebbwatch.learning.blocks import Blocks
from ebbwatch.operators import features, ranking
from ebbwatch.operators.repeats import deduplicate
from ebbwatch.plans import reports
from ebbwatch.plans.features import read_sales
from ebbwatch.schemas import ORDER_LINE, to_ddl
from ebbwatch.sources import feed
from ebbwatch.sources.tables import read_table
from tests import odd_tables
from tests.helpers import assert_same_rows, write


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_features_stay_in_jvm_prune_columns_and_avoid_single_partition(
    spark, small, plan_of
):
    plan = plan_of(
        features.distributor_features(
            read_sales(spark, small), features.day("2011-12-01")
        )
    )
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert not re.search("ReadSchema: .*(description|country)", plan)


def test_features_aggregate_lines_to_orders_only_once(spark, small, plan_of):
    features_df = features.distributor_features(
        read_sales(spark, small), features.day("2011-12-01")
    )
    features_df.collect()
    executed_plan = plan_of(features_df).partition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("Scan parquet"),
        executed_plan.count("ReusedExchange"),
    ) == (2, 1)


def test_filtering_parsed_feed_does_not_reparse(spark, small, plan_of):
    lines_df = feed.select_well_formed_lines(
        feed.parse_feed(read_table(spark, small, "line_feed"))
    )
    assert (
        plan_of(lines_df.filter("quantity > 0 AND country IS NOT NULL")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_stream_deduplicates_hot_key_before_shuffle(spark, source, target):
    lines = odd_tables.make_line_rows()
    write(source, "order_lines", lines + lines[:1] * 30_000, "part-0")
    stream_df = spark.readStream.schema(to_ddl(ORDER_LINE)).parquet(
        f"{source}/order_lines.parquet"
    )

    writer = deduplicate(stream_df).writeStream.trigger(availableNow=True)
    query = writer.start(f"{target}/lines", checkpointLocation=f"{target}/checkpoint")
    query.awaitTermination()

    assert_same_rows(spark.read.parquet(f"{target}/lines"), lines)
    assert (
        sum(
            batch.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
            for batch in query.recentProgress
        )
        < 5
    )


def test_win_back_list_applies_window_group_limit_before_shuffle(spark, small, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(reports.win_back_list(spark, small))
    )


def test_filtering_by_segment_does_not_recompute_scores(spark, small, plan_of):
    [condition] = re.findall(
        "Condition : .*r_score.*", plan_of(reports.win_back_list(spark, small))
    )
    assert "monetary" not in condition


def test_range_partition_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("group", lit("hot"))
    partition_sizes_df = (
        ranking.range_partition(skewed_df, ["group"], col("id"))
        .groupBy(ranking.PARTITION_ID)
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1500


@pytest.fixture
def group_sizes(monkeypatch) -> list[int]:
    """Patch Blocks.map_groups to record the row count of each group that a forest shuffles."""
    original_map_groups, sizes = Blocks.map_groups, []

    def spy_map_groups(blocks, route_fn, group_fn, schema, num_tasks):
        sizes_df = original_map_groups(
            blocks,
            route_fn,
            lambda _, block: pa.table({"size": [len(block)]}),
            "size bigint",
            num_tasks,
        )
        sizes.extend(row.size for row in sizes_df.collect())
        return original_map_groups(blocks, route_fn, group_fn, schema, num_tasks)

    monkeypatch.setattr(Blocks, "map_groups", spy_map_groups)
    return sizes
