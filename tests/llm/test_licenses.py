import re

import pytest

from ebbwatch.llm import licenses, queries, query_sql
from ebbwatch.llm.license_templates import NOTICES, notice_template
from tests.helpers import assert_same_rows, read, sql, to_sorted_tuples, write
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, make_documents_df, prose

EDGE_CASES = [
    None,
    "",
    "MIT",
    "mit license mit license, CC-BY cc by by",
    "The GNU General\nPublic_License and the GNU Lesser General Public License",
    "gnu general x license; gnu general public; apache 2 license; acc by; cc byé; MİT license",
    prose("before", 50_000) + " Apache License",
]


def test_main_license_name_positions_match_reference_query(spark, medium, source):
    write(
        source,
        "documents",
        make_documents_df(spark, list(enumerate(EDGE_CASES))).toArrow(),
    )
    for folder in (medium, source):
        expected = sql(
            query_sql.MAIN_LICENSE_NAMES, documents=read(folder, "documents")
        )
        actual = queries.license_findings(spark, folder).toArrow()
        assert_same_rows(actual.select(expected.column_names), expected)
        for row in actual.to_pylist():
            assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
            assert (0 < row["score"] <= 1) == bool(row["labels"])


def test_merges_nearby_diagonals_and_ignores_short_fragments(spark):
    # Synthetic notice with 40 distinct words.
    words = WORDS[:40]
    texts = {
        0: ["x", "x", *words],
        1: [*words[:12], "x", "x", "x", *words[12:25], *words[27:]],
        2: [*words, *words],
        3: words[:20],
        4: [*words[20:], *words[:20]],
        5: [*words[:20], *["x"] * 9, *words[20:]],
    }
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    scanned = licenses.scan(
        make_documents_df(spark, rows), [notice_template("made-up", " ".join(words))]
    ).collect()
    actual = {
        row.doc_id: [(match.start, match.end, match.score) for match in row.matches]
        for row in scanned
    }
    assert actual.pop(5) == [(0, 49, 40 / 49)]
    assert actual == {
        0: [(2, 42, 1)],
        1: [(0, 41, 38 / 41)],
        2: [(0, 40, 1), (40, 80, 1)],
        3: [],
        4: [],
    }


def test_gaps_are_limited_only_by_score_and_nearby_fragments_do_not_affect_matches(
    spark,
):
    # Synthetic notice with 40 distinct words.
    words = WORDS[:40]
    cases = [
        ([*words[:20], *["x"] * 26, *words[20:]], [(0, 66, 40 / 66)]),
        ([*words[:20], *["x"] * 27, *words[20:]], []),
        ([*words[:12], *words[28:]], [(0, 24, 0.6)]),
        ([*words[18:22], *words], [(4, 44, 1)]),
        ([*words[:20], *words[34:38], *["x"] * 6, *words[20:]], [(0, 50, 0.8)]),
        ([*words[:25], *["x"] * 30, *words[36:]], [(0, 25, 25 / 40)]),
        ([*words[:24], *words], [(0, 24, 0.6), (24, 64, 1)]),
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, (text, _) in enumerate(cases)]
    scanned = sorted(
        licenses.scan(
            make_documents_df(spark, rows),
            [notice_template("made-up", " ".join(words))],
        ).collect()
    )
    actual = [
        [(match.start, match.end, match.score) for match in row.matches]
        for row in scanned
    ]
    assert actual == [expected for _, expected in cases]


def test_detects_every_notice_after_minor_edit(spark):
    edited = [
        re.sub(r"^((?:\S+ ){14})\S+", r"\1Some Owner", notice.text).upper()
        for notice in NOTICES
    ]
    scanned = licenses.scan(
        make_documents_df(spark, list(enumerate(edited))), NOTICES
    ).selectExpr("doc_id", "matches.label")
    assert to_sorted_tuples(scanned) == [
        (doc_id, [notice.label]) for doc_id, notice in enumerate(NOTICES)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_scans_edge_case_rows_independently(spark, rows):
    rows = [*rows, *((doc_id, f"{text} cc by") for doc_id, text in rows)]
    scanned = licenses.scan(make_documents_df(spark, rows, clashing=True)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    lowercased = ((doc_id, (text or "").lower()) for doc_id, text in rows)
    expected = [
        (doc_id, len(re.findall(licenses.WORD_PATTERN, text)), text.count("cc by"))
        for doc_id, text in lowercased
    ]
    assert to_sorted_tuples(scanned) == to_sorted_tuples(expected)


def test_query_plan_is_jvm_only_with_single_file_scan(spark, small, capsys):
    queries.license_findings(spark, small).explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop|SortMergeJoin", plan
    )
    assert (plan.count("FileScan"), plan.count("BroadcastHashJoin")) == (1, 1)
