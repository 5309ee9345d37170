"""A plain-Python statement of the record rules, used as a brute-force check.

It reads one line at a time with the standard ``json`` module, independently
of Spark, and says what record that line must become.
"""

from __future__ import annotations

import json


class Written(float):
    """A number with a fraction or an exponent, and its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


_DECODER = json.JSONDecoder(parse_float=Written, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
BLANK = set(" \t\r")
MIN64, MAX64 = -(2**63), 2**63 - 1


def is_blank(line: str) -> bool:
    return all(c in BLANK for c in line)


def first_value(line: str):
    """(ok, value) for the first JSON value of a line after an optional BOM."""
    text = line[1:] if line.startswith("﻿") else line
    text = text.lstrip(" \t\r\n")
    try:
        value, _ = _DECODER.raw_decode(text)
    except ValueError:
        return False, None
    return True, value


def _int64(v):
    if isinstance(v, int) and not isinstance(v, bool) and MIN64 <= v <= MAX64:
        return v
    return None


def _string(v):
    return v if isinstance(v, str) else None


def _text_or_number(v):
    if isinstance(v, str):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return v.text if isinstance(v, Written) else None


def parse_line(line: str):
    """The record of a line as a dict, or None for a blank line."""
    if is_blank(line):
        return None
    ok, obj = first_value(line)
    if not ok or not isinstance(obj, dict):
        return {"id": None, "name": None, "age": None, "office": None, "ts": None,
                "addr_city": None, "corrupt_text": line}
    addr = obj.get("addr")
    city = addr.get("city") if isinstance(addr, dict) else None
    return {
        "id": _int64(obj.get("id")),
        "name": _string(obj.get("name")),
        "age": _int64(obj.get("age")),
        "office": _string(obj.get("office")),
        "ts": _text_or_number(obj.get("ts")),
        "addr_city": _string(city),
        "corrupt_text": None,
    }


def intake_errors(rec) -> str | None:
    errs = []
    if rec["office"] == "":
        errs.append("office: Error: empty field")
    if rec["age"] is None:
        errs.append("age: Error: null field")
    return "; ".join(errs) or None


def event_time(ts):
    """The UTC instant of a ts text in one of the accepted forms, or None."""
    import datetime as dt
    import re

    if ts is None:
        return None
    utc = dt.timezone.utc
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z", ts):
            base, _, frac = ts[:-1].partition(".")
            t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=utc)
            return t + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else t
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts):
            return dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=utc)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}", ts):
            return dt.datetime.fromisoformat(ts).astimezone(utc)
        if re.fullmatch(r"-?\d{1,18}", ts):
            return dt.datetime(1970, 1, 1, tzinfo=utc) + dt.timedelta(milliseconds=int(ts))
    except ValueError:
        return None
    return None


def office_code(office):
    return None if office is None else office.strip().upper()
