"""Run-log reports against their DuckDB statements."""

import duckdb
import pandas as pd
import pytest

from rowgate.plans import runlog

CASES = [
    (runlog.run_status_by_file, runlog.RUN_STATUS_BY_FILE_SQL, ["file_id", "flow_name"]),
    (runlog.stopped_attempts, runlog.STOPPED_ATTEMPTS_SQL, ["attempt_id"]),
    (runlog.file_processing_lag, runlog.FILE_PROCESSING_LAG_SQL, ["file_id", "flow_name"]),
    (runlog.manifest_check, runlog.MANIFEST_CHECK_SQL, ["file_id"]),
]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ("run_log", "landing_files", "person_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if hasattr(v, "item") and not hasattr(v, "to_pydatetime"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql,key", CASES)
def test_matches_duckdb(spark, request, which, fn, sql, key):
    tables_dir = request.getfixturevalue(which)
    got = fn(spark, tables_dir).toPandas()
    want = _duck(tables_dir, sql)
    cols = list(got.columns)
    got_rows = sorted((tuple(_norm(r[c]) for c in cols) for _, r in got.iterrows()), key=repr)
    want_rows = sorted((tuple(_norm(r[c]) for c in cols) for _, r in want[cols].iterrows()), key=repr)
    assert got_rows == want_rows
