"""Validation: attach rule violations to rows and split valid from invalid.

Everything here is one narrow projection and two filters over the input:
no shuffle, no Python evaluation, and the rule booleans are plain predicates
that Catalyst can push to a columnar scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.rules import (
    Rule,
    any_violated,
    compile_rules,
    error_list,
    error_text,
    rules_of,
)

# Name of the column holding a row's list of (field, error) violations.
ERRORS_COLUMN = "arraycoderrorbyfield"

# Rules of the person intake: office must not be "", then age must not be null.
INTAKE_RULES = rules_of([("office", "notEmpty"), ("age", "notNull")])

# Rules of the partner flow: office not null, office not "", age not null.
PARTNER_RULES = rules_of([("office", "notNull"), ("office", "notEmpty"), ("age", "notNull")])


def as_rules(rules: Sequence[Rule] | Iterable[dict]) -> list[Rule]:
    rules = list(rules)
    if rules and isinstance(rules[0], dict):
        return compile_rules(rules)
    return list(rules)


def annotate(df: DataFrame, rules, errors_col: str = ERRORS_COLUMN) -> DataFrame:
    """Add (or replace) the ordered violation list of every row."""
    rules = as_rules(rules)
    return df.withColumn(errors_col, error_list(df, rules))


def validate_fields(df: DataFrame, rules, errors_col: str = ERRORS_COLUMN):
    """Split ``df`` into ``(valid, invalid)``; every row lands in exactly one.

    The valid branch keeps the input columns (minus an inherited error column);
    the invalid branch adds the violation list.  Both are lazy.
    """
    rules = as_rules(rules)
    failed = any_violated(df, rules)
    ok = df.filter(~failed)
    if errors_col in df.columns:
        ok = ok.drop(errors_col)
    ko = df.filter(failed).withColumn(errors_col, error_list(df, rules))
    return ok, ko


def with_verdict(df: DataFrame, rules) -> DataFrame:
    """Add ``branch`` ('ok' or 'ko') and ``errors`` ('field: message; ...' or NULL)."""
    rules = as_rules(rules)
    failed = any_violated(df, rules)
    return df.withColumn("branch", F.when(failed, "ko").otherwise("ok")).withColumn(
        "errors", error_text(df, rules)
    )


def failed_flag(df: DataFrame, rules):
    """Non-null boolean column: the row fails at least one rule."""
    return any_violated(df, as_rules(rules))
