"""Validate rows against named rules, so invalid rows are quarantined with a reason instead of dropped."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, concat_ws, isnull, lit, when
from pyspark.sql.types import StructType

VIOLATIONS = "violations"

# Maps each rule name to a condition that is true when a row violates it.
Rules = dict[str, Column]


def build_schema_rules(schema: StructType, unsigned_columns: Iterable[str]) -> Rules:
    """Build rules that flag nulls in required columns and negative values in unsigned columns."""
    not_null_rules = {
        f"missing_{field.name}": isnull(field.name)
        for field in schema
        if not field.nullable
    }
    return not_null_rules | {
        f"negative_{name}": col(name) < 0 for name in unsigned_columns
    }


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string for a valid row."""
    return concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )


def with_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Append the violated rule names to the `violations` column, preserving any from earlier checks."""
    if VIOLATIONS not in df.columns:
        return df.withColumn(VIOLATIONS, violated_rule_names(rules))
    return df.withColumn(
        VIOLATIONS,
        btrim(concat_ws(",", VIOLATIONS, violated_rule_names(rules)), lit(",")),
    )


def is_valid(violations_column: str = VIOLATIONS) -> Column:
    """Return whether a validated row has no violations."""
    return col(violations_column) == ""
