from pyspark.sql.functions import col, least, lit, xxhash64

from ebbwatch.llm import frames
from tests.helpers import to_sorted_tuples


def test_skewed_group_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("group", least(col("id"), lit(2)))
    single_partition, multi_partition = (
        to_sorted_tuples(
            frames.with_group_row_number(df.repartition(n), "group", ["id"], "no", 64)
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert sorted(
        row_number for group, _, row_number in single_partition if group == 2
    ) == list(range(2998))


def test_repeats_each_row_by_its_count_column(spark):
    df = spark.createDataFrame(
        [(times, times) for times in (1, 1024, 1025, 3000)], "name long, times long"
    )
    assert all(
        expected == count
        for expected, count in frames.repeated(df, "times")
        .groupBy("name")
        .count()
        .collect()
    )


def test_sample_returns_lowest_distinct_hashes_under_skew(spark):
    df = spark.range(30_000).select(xxhash64(least("id", lit(5000))).alias("draw"))
    assert (
        frames.sample_by_lowest_hash(df, 50).collect()
        == sorted(df.distinct().collect())[:50]
    )
