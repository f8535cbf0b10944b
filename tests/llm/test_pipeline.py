import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ebbwatch.llm import queries
from ebbwatch.llm.frames import store
from tests.helpers import write
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.llm.test_packing import TOKENIZER, get_validated_loads


def write_tables(spark, folder: str, rows, toxic_ids) -> str:
    documents = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    write(
        folder,
        "labels",
        pa.table(
            {"doc_id": ids, "toxic": np.int32([row[0] in toxic_ids for row in rows])}
        ),
    )
    return write(folder, "documents", documents.toArrow())


def test_pipeline_applies_all_stages_and_preserves_clean_text(spark, source):
    # The toxic term "grumbox" and the email address are both synthetic.
    clean = {doc_id: prose(doc_id) for doc_id in range(150)}
    toxic = {doc_id: f"{prose(doc_id)} grumbox" for doc_id in range(200, 250)}
    duplicates_and_pii = {
        300: clean[0],
        301: f"{clean[1]} more",
        302: "write to pat@example.org",
    }
    packed = corpus_pipeline.run(
        spark,
        write_tables(
            spark, source, list((clean | toxic | duplicates_and_pii).items()), toxic
        ),
    )

    texts = {
        row.doc_id: TOKENIZER.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in packed.collect()
    }
    assert texts == clean | {302: "write to [EMAIL]"}
    assert max(get_validated_loads(packed)) <= 2048


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(EDGE_CASE_ROWS, [13, 8, 8]), ([], [0, 0, 0])],
    ids=["odd", "none"],
)
def test_stages_preserve_schema_for_edge_case_rows(spark, source, rows, counts):
    docs = queries.read(spark, write_tables(spark, source, rows, ()), "documents")
    schema = docs.schema
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, counts):
        docs = store(stage(spark, docs, source))
        assert (docs.schema, docs.count()) == (schema, expected_count)
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert (
        corpus_pipeline.pack_sequences(spark, docs, source).filter("start = 0").count()
        == counts[-1]
    )
