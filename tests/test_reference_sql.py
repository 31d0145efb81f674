"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB."""

import math

import duckdb
import pytest

from tests.conftest import data_dir
from tidystar import jobs

TABLES = ("raw_tickets", "raw_customers", "clean_ticket_export")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", jobs.reference_sql_names())
def test_job_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(jobs.reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert _rows(got) == _rows(expected)
