"""Tests for running reports and data preparation from a persisted feature store, without order lines."""

import inspect

import pytest

from ebbwatch.catalog import all_jobs
from ebbwatch.plans.features import feature_store, publish_to_database
from ebbwatch.plans.reports import exploration_report
from ebbwatch.sources.database import Database
from ebbwatch.sources.tables import read_table
from tests import odd_tables
from tests.helpers import to_sorted_tuples, write

JOBS_WITH_STORE_OPTION = {
    name
    for name, job in all_jobs().items()
    if "store" in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def stored(spark, odd, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("stored"))
    feature_store(spark, odd, store_dir)
    return write(store_dir, "distributors", odd_tables.make_distributor_rows())


def test_rejects_feature_store_with_missing_column(spark, stored, source):
    database = Database.configured(spark)
    incomplete_df = read_table(spark, stored, "feature_store").drop("monetary")
    publish_to_database(incomplete_df, database)
    write(source, "feature_store", incomplete_df.toArrow())
    for store in ("table", "database"):
        with pytest.raises(ValueError, match="monetary"):
            exploration_report(spark, source, store=store, url=database.url)
