"""Jobs whose result can be stated in SQL, compared with DuckDB over the same tables."""

from collections import Counter

import duckdb
import pytest

from lineweave.plans import jobs
from tests.conftest import data_dir

TABLES = ["pessoa_export", "score1_export", "inquiry_export", "city_export", "segment_export", "bureau_export"]


def _duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(jobs.scan_named_lines_job, jobs.SCAN_NAMED_LINES_SQL), (jobs.exact_duplicate_lines, jobs.EXACT_DUPLICATE_LINES_SQL)],
)
def test_job_matches_sql(spark, sf, job, sql):
    base = data_dir(sf)
    got = Counter(tuple(r) for r in job(spark, base).collect())
    want = Counter(tuple(r) for r in _duck(base, sql))
    assert got == want
