"""Writing small tables, running the SQL definitions, and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ebbwatch import definitions
from ebbwatch.learning.blocks import Block
from ebbwatch.schemas import ID, LABEL, MODEL_FEATURES, TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


class SimulatedCrash(Exception):
    """Stands for the application being killed."""


def table(name: str, rows) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[kind] for column, kind in TABLES[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder, name: str, rows, part: str = "") -> str:
    """Write a table as one file or, given a `part`, add a file to the table's folder."""
    path = Path(folder) / f"{name}.parquet" / (part and f"{part}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows if isinstance(rows, pa.Table) else table(name, rows), path)
    return str(folder)


def read(folder, name: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{name}.parquet")


def read_json_document(folder, name: str):
    return json.loads((Path(folder) / f"{name}.json").read_text())


def sql(query: str, folder: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run DuckDB over a folder's tables, some of which may be given or replaced by name."""
    stored = {
        name: read(folder, name)
        for name in TABLES
        if folder and (Path(folder) / f"{name}.parquet").is_file()
    }
    with duckdb.connect() as connection:
        for name, rows in (stored | tables).items():
            connection.register(name, rows)
        return connection.sql(query).to_arrow_table()


def run_reference_query(
    name: str, folder: str | None = None, **tables: pa.Table
) -> pa.Table:
    return sql(definitions.build_query(name), folder, **tables)


def to_sorted_tuples(rows) -> list[tuple]:
    """The rows of a DataFrame, an Arrow table or a list, in a fixed order."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def order(row: tuple) -> list[str]:
        return [
            f"{round(value, 6) + 0.0:.9g}" if isinstance(value, float) else str(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=order)


def assert_same_rows(actual, expected) -> None:
    def same(one, other) -> bool:
        if isinstance(one, float) and isinstance(other, float):
            return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
        return one == other

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(same, found, wanted)
        ), f"{found} != {wanted}"


def to_pandas_by_id(rows):
    """A DataFrame in pandas, indexed and sorted by distributor."""
    return rows.toArrow().to_pandas().set_index(ID).sort_index()


def to_feature_label_arrays(
    rows, features=MODEL_FEATURES
) -> tuple[np.ndarray, np.ndarray]:
    """A row of features and a label per distributor, in the order of their ids."""
    frame = to_pandas_by_id(rows)
    return frame[list(features)].to_numpy(), frame[LABEL].to_numpy()


def make_random_block(size: int) -> Block:
    """Binned rows in five folds, with labels that follow no pattern."""
    draw = np.random.default_rng(0).integers
    rows = np.arange(size)
    keys = draw(2**32, size=size, dtype=np.uint32)
    labels = draw(2, size=size, dtype=np.int8)
    bins = draw(64, size=(len(MODEL_FEATURES), size), dtype=np.uint8)
    return Block(
        pa.array(rows).cast(pa.string()), keys, labels, np.int8(rows % 5), bins
    )


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean()) / 2


def inject_crash(monkeypatch, owner, method: str, argument: str, skip: int = 0) -> None:
    """Make a method raise `Stop`, once, just after it has done its work for an argument with the given text."""
    original, calls = getattr(owner, method), []

    def stopping(*arguments, **options):
        result = original(*arguments, **options)
        if any(isinstance(given, str) and argument in given for given in arguments):
            calls.append(argument)
            if len(calls) == skip + 1:
                raise SimulatedCrash(argument)
        return result

    monkeypatch.setattr(owner, method, stopping)
