"""Lake queries against their DuckDB reference SQL (an independent JSON
parser), over the same Parquet tables registered as views."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import assert_same_rows
from procurelake.plans import audits
from procurelake.sources import logs

CASES = [
    (audits.current_lake_state, audits.CURRENT_LAKE_STATE_SQL),
    (audits.lake_health, audits.LAKE_HEALTH_SQL),
    (audits.failed_requests, audits.FAILED_REQUESTS_SQL),
    (audits.run_summary, audits.RUN_SUMMARY_SQL),
    (audits.non_empty_pages, audits.NON_EMPTY_PAGES_SQL),
    (audits.attempt_history, audits.ATTEMPT_HISTORY_SQL),
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in logs.LOG_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, path), duck(path, sql))
