"""Tables and records in plain Python, for comparing reports with brute-force versions."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from record_model import intake_errors, parse_line

PERSON_PATH = re.compile(r"/data/input/events/person/[^/]*/[^/]*\.jsonl")
PARTNER_PATH = re.compile(r"/data/input/events/partner/[^/]*/[^/]*\.jsonl")


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def records(tables_dir):
    """The record of every line that is not blank, with the line's own columns and its errors."""
    found = [(row, parse_line(row["line"])) for row in table(tables_dir, "person_lines")]
    return [{**row, **rec, "errors": intake_errors(rec)} for row, rec in found if rec is not None]


def landed_records(tables_dir):
    """Records of lines whose file is known, with the file's columns, in the order they arrived."""
    files = {f["file_id"]: f for f in table(tables_dir, "landing_files")}
    found = [{**files[r["file_id"]], **r} for r in records(tables_dir) if r["file_id"] in files]
    return sorted(found, key=arrival)


def arrival(rec):
    return rec["landed_at"], rec["file_id"], rec["line_no"], rec["line_id"]


def message(rec):
    """The person message of a record: its filled fields as compact JSON."""
    fields = {k: rec[k] for k in ("name", "age", "office") if rec[k] is not None}
    return json.dumps(fields, ensure_ascii=False, separators=(",", ":"))


def naive(value):
    """UTC times without their zone, as a session in UTC returns them."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(value, dt.datetime) and value.tzinfo else value


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, want):
    assert rows(df) == sorted((tuple(map(naive, r)) for r in want), key=repr)
