"""Cleaning rules as Column expressions.

Every rule rewrites one column in place, and later rules see earlier results.
The whole list compiles into a single ``select``, so a table with many rules
still costs one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parsing import convert
from ledgerline.spec import Rule


def title_case(c: Column) -> Column:
    """Outer spaces removed, each space-separated word capitalised, the rest lower case."""
    return F.initcap(F.trim(c))


def upper_trim(c: Column) -> Column:
    """Outer spaces removed, upper-cased."""
    return F.upper(F.trim(c))


_TARGET = {
    "cast_string": T.StringType(),
    "cast_double": T.DoubleType(),
    "cast_int": T.IntegerType(),
    "to_timestamp": T.TimestampType(),
}


def _rewrite(rule: Rule, expr: Column, dtype: T.DataType) -> tuple[Column, T.DataType]:
    a = rule.action
    if a == "initcap_trim":
        return title_case(expr.cast(T.StringType())), T.StringType()
    if a == "upper_trim":
        return upper_trim(expr.cast(T.StringType())), T.StringType()
    if a in _TARGET:
        target = _TARGET[a]
        return convert(expr, dtype, target), target
    if a == "fill_null":
        default = F.lit(rule.default)
        if not isinstance(dtype, T.StringType):
            default = default.cast(dtype)
        return F.coalesce(expr, default), dtype
    if a == "replace_value":
        return F.when(expr == F.lit(rule.old), F.lit(rule.new)).otherwise(expr), dtype
    raise ValueError(f"unsupported action {a!r}")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``rules`` in order as one projection.

    A rule on a missing column is a no-op, as is renaming a missing column.
    """
    names = list(df.columns)
    exprs: dict[str, Column] = {c: F.col(c) for c in names}
    types: dict[str, T.DataType] = {f.name: f.dataType for f in df.schema.fields}
    for rule in rules:
        if rule.column not in exprs:
            continue
        if rule.action == "rename":
            new = rule.new_name
            idx = names.index(rule.column)
            names[idx] = new
            exprs[new] = exprs.pop(rule.column)
            types[new] = types.pop(rule.column)
            continue
        exprs[rule.column], types[rule.column] = _rewrite(rule, exprs[rule.column], types[rule.column])
    return df.select(*[exprs[c].alias(c) for c in names])
