import pytest

from lakeside.jobs import BATCH_JOBS
from lakeside.sources.tables import SCHEMAS

FIXED_SIZE = {"profile_columns": 7, "validation_report": 10, "referential_integrity_check": 7}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_jobs_on_empty_tables(spark, empty_tables, name):
    rows = BATCH_JOBS[name](spark, empty_tables).collect()
    assert len(rows) == FIXED_SIZE.get(name, 0)
    for row in rows:
        assert all(v == 0 for k, v in row.asDict().items() if k not in ("column_name", "table_name", "rule_name",
                                                                          "source"))
