"""Small test corpora. All texts, addresses and numbers are synthetic."""

import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WORDS = [
    "".join(parts)
    for parts in product(("ba", "ko", "mi", "zu", "ré", "tö", "ñe", "la"), repeat=3)
]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score toxic spans ids size start length offset shard slot group salt row key node block count word words "
    "position template copies bin level item rank segment batch floor a.b"
).split()


def prose(seed, length: int = 60) -> str:
    return " ".join(Random(seed).choices(WORDS, k=length))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (None, prose("no id")),
    (None, None),
    (5, prose("repeated row")),
    (5, prose("repeated row")),
    (5, prose("repeated id")),
    (6, prose("repeated row")),
    (
        -7,
        "İstanbul ΟΔΟΣ 日本語 😀 e\N{COMBINING ACUTE ACCENT}\x00\N{NO-BREAK SPACE}\x1c\x85 <|endoftext|>",
    ),
    (8, prose("longer than a chunk", 300_000)),
    (2**62, "x" * 20_000),
]


def make_documents_df(spark, rows, clashing: bool = False) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, adding `CONFLICTING_COLUMNS` if `clashing` is set."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def read_tokenizer_json(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()
