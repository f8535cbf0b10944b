import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import md5, octet_length

from ebbwatch.llm import queries, sharding
from tests.helpers import read, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.llm.test_best_fit import reference_best_fit


def shard_by_text(documents, **sizing_options):
    return sharding.assign_shards(
        documents, md5("text"), octet_length("text"), **sizing_options
    )


def assert_intact_groups_and_contiguous_slots(sharded_pdf) -> None:
    assert (sharded_pdf.groupby("text", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_shard_slots_produces_forty_balanced_shards(spark, medium):
    documents = read(medium, "documents").to_pandas()
    sharded_pdf = (
        queries.shard_slots(spark, medium).toPandas().merge(documents, validate="1:1")
    )
    assert len(sharded_pdf) == len(documents)
    assert list(sharded_pdf["size"]) == [
        len(text.encode()) + 16 for text in sharded_pdf.text
    ]
    assert list(sharded_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    assert_intact_groups_and_contiguous_slots(sharded_pdf)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )


def test_fixed_capacity_matches_reference_best_fit(spark):
    texts = ["x" * (i * 37 % 211 + 1) for i in range(300)]
    sharded_pdf = shard_by_text(
        make_documents_df(spark, list(enumerate(texts))), capacity=400
    ).toPandas()
    sizes = [len(text) * count for text, count in Counter(texts).items()]
    assert sorted(
        sharded_pdf.text.str.len().groupby(sharded_pdf.shard).sum()
    ) == reference_best_fit(sizes, 400)


def test_hot_key_gets_its_own_shard_and_other_shards_stay_balanced(spark):
    texts = ["copy" * 200 if i % 3 == 0 else f"{i:x>{i % 90 + 5}}" for i in range(1500)]
    sharded_pdf = shard_by_text(
        make_documents_df(spark, list(enumerate(texts))), shard_count=10
    ).toPandas()
    assert_intact_groups_and_contiguous_slots(sharded_pdf)
    *other_sizes, max_size = sorted(
        sharded_pdf.text.str.len().groupby(sharded_pdf.shard).sum()
    )
    assert (max_size, len(other_sizes)) == (500 * 800, 9) and other_sizes[
        -1
    ] < 1.01 * other_sizes[0]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_sharding_preserves_columns_of_edge_case_rows(spark, rows):
    documents = make_documents_df(spark, rows, clashing=True)
    sharded_df = shard_by_text(documents, shard_count=40)
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        documents.drop("shard", "slot")
    )
    assert_intact_groups_and_contiguous_slots(sharded_df.toPandas())


def test_written_shards_are_in_slot_order(spark, target):
    sharding.write_shards(
        shard_by_text(
            make_documents_df(spark, [(i, str(i)) for i in range(100, 400)]),
            shard_count=3,
        ),
        target,
    )
    for shard in range(3):
        part_files = sorted(Path(target, f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(100))


@pytest.mark.parametrize(
    "goal", [{}, {"capacity": 5, "shard_count": 5}, {"shard_count": 0}]
)
def test_requires_exactly_one_positive_sizing_option(spark, goal):
    with pytest.raises(ValueError, match="either"):
        shard_by_text(make_documents_df(spark, []), **goal)
