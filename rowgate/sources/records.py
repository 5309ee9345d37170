"""Turn raw JSON Lines text into person records.

One ``from_json`` call parses each line into VARIANT values, so the parser
runs once per line inside the JVM and every later check (is this an integer?
a string? an object?) reads the typed variant instead of re-parsing text.

Record semantics:

* A blank line (empty, or only spaces, tabs and carriage returns) is no record.
* A leading byte-order mark is ignored; only the first JSON value on a line
  counts and text after it is ignored.
* If that value is malformed or not an object, the record is corrupt: every
  field is null and ``corrupt_text`` holds the line exactly as stored.
* Keys match case-sensitively.  ``id`` and ``age`` keep only JSON integers in
  64-bit range; ``name`` and ``office`` keep only JSON strings, unchanged;
  ``ts`` keeps a string's text or a number as written; ``addr.city`` keeps a
  string inside an ``addr`` object.
* Of a key that an object repeats, the last value counts.  Spark accepts such
  objects only with a session setting, which reading records turns on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The top-level keys of a person record, as they appear in the JSON objects.
RECORD_KEYS = ("id", "name", "age", "office", "ts", "addr")

# Columns of a parsed record, in output order.
RECORD_FIELDS = ("id", "name", "age", "office", "ts", "addr", "corrupt_text")

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = ", ".join(f"{k} VARIANT" for k in RECORD_KEYS) + f", {_CORRUPT} STRING"
# Only what the JSON standard allows: no single quotes, no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT}

BLANK_PATTERN = r"^[ \t\r]*$"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
TS_NUMBER = r'"ts"[ \t\r]*:[ \t\r]*(-?[0-9][0-9.eE+-]*)'


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only spaces, tabs and carriage returns."""
    return line.rlike(BLANK_PATTERN)


def without_bom(line: Column) -> Column:
    """The line with one leading byte-order mark removed."""
    return F.regexp_replace(line, "^\ufeff", "")


def record_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are not blank, in a session that accepts objects with repeated keys."""
    lines.sparkSession.conf.set(REPEATED_KEYS, "true")
    return lines.filter(~is_blank(F.col(line_col)))


def long_numbers(line: Column) -> Column:
    """A struct of the record's values as text if the line may hold integers beyond 64 bits, else NULL."""
    schema = ", ".join(f"{k} STRING" for k in RECORD_KEYS)
    return F.when(line.rlike("[0-9]{19}"), F.from_json(without_bom(line), schema, _STRICT))


def variant_kind(v: Column, text: Column | None = None) -> Column:
    """The JSON kind of a variant value as a word.

    integer (number without fraction or exponent), decimal, string, boolean,
    object, array or null; SQL NULL when the key is absent.  Integers beyond 64
    bits are only told from decimals if their ``text`` is given.
    """
    t = F.schema_of_variant(v)
    if text is not None:
        t = F.when((t.startswith("DECIMAL") | (t == "DOUBLE")) & text.rlike("^-?[0-9]+$"), "BIGINT").otherwise(t)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "BIGINT", "integer")
        .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), "decimal")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "VOID", "null")
        .otherwise("other")
    )


def _as_bigint(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def _as_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _as_text_or_number(v: Column, line: Column) -> Column:
    """A string's text, or a number as the line writes it after the key ``ts``.

    A variant keeps a number's value but not its form (``1.50``, ``1e3``).  The
    last number of the same value after such a key is taken from the line.
    """
    t = F.schema_of_variant(v)
    text = F.variant_get(v, "$", "string")
    written = F.filter(
        F.regexp_extract_all(line, F.lit(TS_NUMBER), F.lit(1)),
        lambda number: number.try_cast("double") == F.variant_get(v, "$", "double"),
    )
    return F.when((t == "STRING") | (t == "BIGINT"), text).when(
        t.startswith("DECIMAL") | (t == "DOUBLE"), F.coalesce(F.try_element_at(written, F.lit(-1)), text)
    )


def parse_json_object(line: Column) -> Column:
    """Parse a line into a struct of VARIANT values plus the corrupt-record text."""
    return F.from_json(without_bom(line), _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_corrupt(parsed: Column) -> Column:
    return parsed.isNull() | parsed[_CORRUPT].isNotNull()


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every non-blank line into one person record.

    All columns of ``lines`` other than ``line_col`` are kept in front (for
    example ``line_id``, ``file_id``, ``line_no``); the record columns
    ``id, name, age, office, ts, addr, corrupt_text`` follow.  ``addr`` is a
    ``struct<city: string>`` so that dotted rules such as ``addr.city`` apply.
    """
    keep = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    # Spark would parse a line anew for each field that a later filter reads, but it moves no filter below an explode.
    parsed = record_lines(lines, line_col).select(
        *keep, line.alias("_line"), F.explode(F.array(parse_json_object(line))).alias("_p")
    )
    p = F.col("_p")
    bad = is_corrupt(p)

    def field(expr: Column) -> Column:
        return F.when(~bad, expr)

    addr = p["addr"]
    city = F.variant_get(addr, "$.city", "variant")
    addr_struct = F.when(
        F.schema_of_variant(addr).startswith("OBJECT"),
        F.struct(_as_string(city).alias("city")),
    )
    return parsed.select(
        *keep,
        field(_as_bigint(p["id"])).alias("id"),
        field(_as_string(p["name"])).alias("name"),
        field(_as_bigint(p["age"])).alias("age"),
        field(_as_string(p["office"])).alias("office"),
        field(_as_text_or_number(p["ts"], F.col("_line"))).alias("ts"),
        field(addr_struct).alias("addr"),
        F.when(bad, F.col("_line")).alias("corrupt_text"),
    )


def raw_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per top-level key of every non-corrupt record.

    Keeps all columns of ``lines`` except the text and adds ``key`` (exactly as
    written) and ``value`` (VARIANT; a JSON null is a variant null).  Used by the
    profiling reports, which judge raw JSON values rather than parsed fields.
    """
    keep = [c for c in lines.columns if c != line_col]
    line = F.col(line_col)
    objects = record_lines(lines, line_col).select(
        *keep,
        F.from_json(without_bom(line), "MAP<STRING, VARIANT>", _STRICT).alias("_m"),
    )
    return objects.filter(F.col("_m").isNotNull()).select(
        *keep, F.explode(F.col("_m")).alias("key", "value")
    )
