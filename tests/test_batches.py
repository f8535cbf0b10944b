from pathlib import Path

import pytest

from ebbwatch.sources import batches, files
from ebbwatch.sources.batches import BatchTables, fingerprint
from tests.helpers import SimulatedCrash, to_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "name string, note string")


def test_failed_batch_is_not_committed(spark, target, pairs):
    tables = BatchTables(spark, target)
    with tables.batch("first"):
        tables.append("log", pairs(("a", "1")))
    with pytest.raises(SimulatedCrash), tables.batch("stopped"):
        tables.append("log", pairs(("b", "lost")))
        raise SimulatedCrash
    with tables.batch("elsewhere"):
        tables.replace("other", pairs())
    with tables.batch("last"):
        tables.append("log", pairs(("c", "3")))

    reopened = BatchTables(spark, target)
    assert to_sorted_tuples(reopened.read("log")) == [("a", "1"), ("c", "3")]
    assert [reopened.has_taken(name) for name in ("first", "stopped", "last")] == [
        True,
        False,
        True,
    ]


def test_partially_written_commit_marker_is_ignored(spark, target, pairs):
    tables = BatchTables(spark, target)
    for name in ("old", "new"):
        with tables.batch(name):
            tables.replace("state", pairs((name, None)))
    files.write_bytes(spark, f"{target}/_batches/0000000001-new", b'{"batch')

    reopened = BatchTables(spark, target)
    assert not reopened.has_taken("new")
    assert to_sorted_tuples(reopened.read("state")) == [("old", None)]


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, target, pairs, monkeypatch
):
    monkeypatch.setattr(batches, "CHANGES_PER_COPY", 2)
    tables, expected = BatchTables(spark, target), {}
    for batch_no, keys in enumerate(
        [("a", None), (None, "b"), ("b",), ("c",), ("a", None)]
    ):
        changes = dict.fromkeys(keys, str(batch_no))
        with tables.batch(f"batch/{batch_no}"):
            tables.upsert("state", pairs(*changes.items()), ["name"])
        expected |= changes
        assert to_sorted_tuples(tables.read("state")) == to_sorted_tuples(
            expected.items()
        )
    assert tables.written("state").select(batches.BATCH_NO).distinct().count() == 2


def test_commit_marker_size_is_constant_across_consecutive_appends(
    spark, target, pairs
):
    tables = BatchTables(spark, target)
    for name in "abcd":
        with tables.batch(name):
            tables.append("log", pairs((name, None)))
    assert (
        len({marker.stat().st_size for marker in Path(target, "_batches").glob("0*")})
        == 1
    )
    assert BatchTables(spark, target).read("log").count() == 4


def test_fingerprint_depends_on_content_not_row_order(pairs):
    assert fingerprint(pairs(("a", None), ("b", "x"))) == fingerprint(
        pairs(("b", "x"), ("a", None))
    )
    assert fingerprint(pairs(("a", None))) != fingerprint(pairs((None, "a")))
