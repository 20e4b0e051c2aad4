"""The three layers as lazy DataFrames over raw landing tables.

For reports and ad-hoc analysis nothing needs to be stored first: bronze is
the raw rows plus audit columns, silver is the spec applied to bronze, gold is
the fact and marts over silver. Catalyst sees the whole chain as one plan, so
it prunes every column the report does not use and pushes filters down to the
raw scans. The stored path (``Lakehouse``) uses exactly the same operators.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import marts as gold_ops
from ledgerline.operators.refine import as_of, refine
from ledgerline.plans import commerce
from ledgerline.sources.bronze import utc_now, with_audit
from ledgerline.sources.landing import LandingTables


class LayerViews:
    """Bronze, silver and gold over every landing of a set of raw tables."""

    def __init__(self, source: LandingTables, load_time: dt.datetime | None = None,
                 specs=commerce.ALL) -> None:
        self.source = source
        self.load_time = load_time or utc_now()
        self.specs = {s.name: s for s in specs}

    @classmethod
    def from_folder(cls, spark: SparkSession, raw_dir: str, **kw) -> LayerViews:
        return cls(LandingTables.from_folder(spark, raw_dir, [s.name for s in commerce.ALL]), **kw)

    def raw(self, name: str) -> DataFrame:
        return self.source.all_rows(self.specs[name])

    def bronze(self, name: str) -> DataFrame:
        spec = self.specs[name]
        return with_audit(self.source.all_rows(spec), spec, self.load_time)

    def silver(self, name: str, columns=None) -> DataFrame:
        """The silver table, or only ``columns`` of it (a cheaper plan, same values)."""
        return refine(self.bronze(name), self.specs[name], self.silver, columns)

    def silver_as_of(self, name: str, cutoff) -> DataFrame:
        return as_of(self.bronze(name), self.specs[name], cutoff, self.silver)

    @cached_property
    def fact(self) -> DataFrame:
        return gold_ops.fact_order_items(
            *[self.silver(n, cols) for n, cols in gold_ops.FACT_INPUTS.items()])

    def mart(self, name: str) -> DataFrame:
        return gold_ops.MARTS[name](self.fact)
