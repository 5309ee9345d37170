"""Field rules as Spark column expressions.

A rule expression is True when the value *violates* the rule and is never
NULL, so that ``filter(failed)`` and ``filter(~failed)`` split rows cleanly
(three-valued logic would otherwise drop rows from both branches).

* ``notEmpty`` fails only on the empty string ``""``: NULL, whitespace and any
  non-string value pass.
* ``notNull`` fails on NULL, including an absent key and a NULL parent of a
  dotted field such as ``addr.city``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

NOT_EMPTY = "notEmpty"
NOT_NULL = "notNull"

# Rule names and the error message each one reports.
RULE_MESSAGES = {
    NOT_EMPTY: "Error: empty field",
    NOT_NULL: "Error: null field",
}

# Element type of the error list: (field, error) pairs.
VIOLATION_TYPE = StructType(
    [StructField("field", StringType(), True), StructField("error", StringType(), True)]
)
ERROR_LIST_TYPE = ArrayType(VIOLATION_TYPE, True)


class SpecError(ValueError):
    """A spec names something this library does not know."""


@dataclass(frozen=True)
class Rule:
    field: str
    rule: str

    @property
    def message(self) -> str:
        return RULE_MESSAGES[self.rule]


def compile_rules(validations: Iterable[dict]) -> list[Rule]:
    """Flatten ``[{field, validations: [...]}, ...]`` into ordered, distinct rules.

    Rules keep the order of the field entries and of the names inside each; a
    repeated (field, rule) pair keeps its first place only.  An unknown rule
    name raises ``SpecError``.
    """
    seen: set[Rule] = set()
    out: list[Rule] = []
    for entry in validations:
        field = entry["field"]
        for name in entry.get("validations", []):
            if name not in RULE_MESSAGES:
                raise SpecError(f"unknown rule {name!r} for field {field!r}")
            r = Rule(field, name)
            if r not in seen:
                seen.add(r)
                out.append(r)
    return out


def rules_of(pairs: Sequence[tuple[str, str]]) -> list[Rule]:
    """Build a rule list from ``(field, rule)`` pairs, keeping first places only."""
    return compile_rules({"field": f, "validations": [r]} for f, r in pairs)


def violated(df: DataFrame, rule: Rule) -> Column:
    """Non-null boolean column: True when ``rule`` fails on a row of ``df``."""
    c = F.col(rule.field)
    if rule.rule == NOT_NULL:
        return c.isNull()
    dtype = df.select(c).schema.fields[0].dataType
    if isinstance(dtype, StringType):
        return F.coalesce(c == F.lit(""), F.lit(False))
    return F.lit(False)


def any_violated(df: DataFrame, rules: Sequence[Rule]) -> Column:
    checks = [violated(df, r) for r in rules]
    if not checks:
        return F.lit(False)
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def error_list(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """The ordered list of (field, error) violations of a row; empty when valid."""
    empty = F.array().cast(ERROR_LIST_TYPE)
    parts = [
        F.when(
            violated(df, r),
            F.array(F.struct(F.lit(r.field).alias("field"), F.lit(r.message).alias("error"))),
        )
        .otherwise(empty)
        .cast(ERROR_LIST_TYPE)
        for r in rules
    ]
    if not parts:
        return empty
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def error_text(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Violations as ``'field: message'`` items joined by ``'; '``; NULL when valid."""
    items = [F.when(violated(df, r), F.lit(f"{r.field}: {r.message}")) for r in rules]
    if not items:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws("; ", *items), F.lit(""))


def error_list_text(errors: Column) -> Column:
    """Render a stored error list as ``'field: error'`` items joined by ``'; '``."""
    return F.nullif(
        F.array_join(F.transform(errors, lambda e: F.concat_ws(": ", e["field"], e["error"])), "; "),
        F.lit(""),
    )
