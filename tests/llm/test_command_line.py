import pyarrow.parquet as pq

from ebbwatch.llm.__main__ import main
from tests.helpers import read


def test_cli_runs_query_and_writes_output(spark, small, target):
    main(["license_findings", "--source", small, "--output", target])
    assert len(pq.read_table(target)) == len(read(small, "documents"))
