"""Bronze-to-silver refinement: lookup join, group collapse, key dedup.

``refine`` applies a table spec in its fixed order: cleaning rules, then the
lookup join, then the group collapse, then the key dedup. Each step is a pure
DataFrame transformation, so the whole refinement is one lazy plan that
Catalyst can prune and push filters through.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ordering import first_by, latest_per_key
from ledgerline.operators.joins import join_small
from ledgerline.operators.rules import apply_rules
from ledgerline.spec import Collapse, Lookup, TableSpec

KEY_HASH = "__key_hash"
#: Largest size of the hashes of repeated keys that may be sent whole to every task.
REPEATED_LIMIT_BYTES = 16 << 20


def lookup_join(df: DataFrame, lookup: DataFrame, spec: Lookup) -> DataFrame:
    """Join ``lookup`` on same-named keys, keeping the left side's columns on a clash.

    Lookup columns that share a name with a non-key column of ``df`` are
    dropped before the join, so the result has each name once, with the left
    value. After the join, ``fill_after`` replaces NULLs in matched and
    unmatched rows alike.
    """
    keys = list(spec.on)
    clashes = [c for c in lookup.columns if c in df.columns and c not in keys]
    joined = join_small(df, lookup.drop(*clashes), keys, spec.how)
    joined = joined.select(*df.columns, *[c for c in joined.columns if c not in df.columns])
    if spec.fill_after:
        types = {f.name: f.dataType for f in joined.schema.fields}
        fills = {}
        for column, value in spec.fill_after:
            lit = F.lit(value)
            if not isinstance(types[column], T.StringType):
                lit = lit.cast(types[column])
            fills[column] = F.coalesce(F.col(column), lit)
        joined = joined.withColumns(fills)
    return joined


def collapse(df: DataFrame, spec: Collapse) -> DataFrame:
    """One row per group: means of the ``avg`` columns, one representative row's ``first`` columns.

    The representative row is the first in ascending order of the non-key
    columns with NULLs last, so the choice is deterministic. Columns not listed
    are dropped. Partial aggregation runs before the shuffle, so a hot group
    costs one buffer per partition, not one task holding all its rows.
    """
    keys = list(spec.group_by)
    means = [F.avg(c).alias(c) for c, a in spec.aggs if a == "avg"]
    firsts = [c for c, a in spec.aggs if a == "first"]
    order = [c for c in df.columns if c not in keys]
    aggs = list(means)
    if firsts:
        aggs.append(first_by(firsts, order).alias("__first"))
    out = df.groupBy(*keys).agg(*aggs)
    if firsts:
        out = out.select(*keys, *[c for c, a in spec.aggs if a == "avg"],
                         *[F.col("__first")[c].alias(c) for c in firsts])
    listed = [c for c, _ in spec.aggs]
    return out.select(*keys, *listed)


def dedup(df: DataFrame, keys: Sequence[str], sequence: str | None = "landed_at") -> DataFrame:
    """One row per key: the newest ``sequence`` value, ties to the other columns ascending."""
    if not keys:
        return df
    return latest_per_key(df, keys, sequence)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes of all keys that several rows have; two keys with one hash count as repeated."""
    return (df.groupBy(F.xxhash64(*keys).alias(KEY_HASH)).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1).select(KEY_HASH))


def dedup_repeated(df: DataFrame, repeated: DataFrame, keys: Sequence[str],
                   sequence: str | None = "landed_at") -> DataFrame:
    """``dedup`` that moves only rows whose key is among the ``repeated_keys`` of ``df``.

    Every task gets all of ``repeated``, so it must be small.
    """
    hashed, repeated = df.withColumn(KEY_HASH, F.xxhash64(*keys)), F.broadcast(repeated)
    several = hashed.join(repeated, KEY_HASH, "left_semi").select(*df.columns)
    single = hashed.join(repeated, KEY_HASH, "left_anti").select(*df.columns)
    return single.unionByName(dedup(several, keys, sequence))


LookupResolver = Callable[[str], DataFrame]


def narrow_for_dedup(df: DataFrame, keys: Sequence[str], sequence: str | None,
                     columns: Sequence[str]) -> DataFrame:
    """Drop the columns a dedup does not need to pick the right values of ``columns``.

    The winner of a key is decided by the sequence, then the other columns
    left to right. Columns after the last one the caller needs can only break
    ties between rows that already agree on every needed column, so they are
    dropped before the shuffle. Readers of a few columns (e.g. the review
    score) then never move wide text (the review messages) across the network.
    """
    order = [c for c in df.columns if c not in keys and c != sequence]
    last = max((order.index(c) for c in columns if c in order), default=-1)
    keep = [*keys, *([sequence] if sequence in df.columns else []), *order[: last + 1]]
    return df.select(*keep)


def refine(bronze: DataFrame, spec: TableSpec, resolve: LookupResolver | None = None,
           columns: Sequence[str] | None = None) -> DataFrame:
    """Apply ``spec`` to a bronze table: rules, lookup join, collapse, dedup.

    With ``columns``, only those output columns are returned, and the dedup
    carries only what it needs to choose them (see ``narrow_for_dedup``).
    """
    df = apply_rules(bronze, spec.rules)
    if spec.join is not None:
        if resolve is None:
            raise ValueError(f"{spec.name}: a lookup join needs a table resolver")
        df = lookup_join(df, resolve(spec.join.source_table), spec.join)
    if spec.aggregate is not None:
        df = collapse(df, spec.aggregate)
    if columns is not None and spec.dedup_keys:
        df = narrow_for_dedup(df, spec.dedup_keys, spec.sequence, columns)
    df = dedup(df, spec.dedup_keys, spec.sequence)
    return df.select(*columns) if columns is not None else df


def as_of(bronze: DataFrame, spec: TableSpec, cutoff, resolve: LookupResolver | None = None,
          sequence: str = "landed_at") -> DataFrame:
    """The silver table as it stood after the landing at ``cutoff``.

    Only bronze rows with ``sequence <= cutoff`` take part; the filter sits on
    the scan, so partition and row-group pruning apply.
    """
    return refine(bronze.where(F.col(sequence) <= F.lit(cutoff)), spec, resolve)


def drop_outlying_points(points: DataFrame, key: str, lat: str, lng: str,
                         max_km: float = 300.0, accuracy: int = 1000,
                         bounds: tuple[float, float, float, float] = (-90.0, -180.0, 90.0, 180.0)) -> DataFrame:
    """Drop points far from their group's median point (e.g. latitude and longitude swapped).

    Points outside ``bounds`` (south, west, north, east) go first, so that they
    neither stay in a small group nor shift its median.

    The median of each coordinate per group comes from ``percentile_approx``,
    a bounded sketch merged across partitions, so a group with millions of
    points costs no more memory than a small one. Points farther than
    ``max_km`` from their group's median are removed; the rest pass unchanged.
    A group where no point is near its median (the two median coordinates
    can come from different points) keeps all its points rather than vanish.
    """
    from ledgerline.functions.geo import haversine_km

    south, west, north, east = bounds
    points = points.where(F.col(lat).between(south, north) & F.col(lng).between(west, east))
    medians = points.groupBy(key).agg(
        F.percentile_approx(lat, 0.5, accuracy).alias("__mlat"),
        F.percentile_approx(lng, 0.5, accuracy).alias("__mlng"))
    near = haversine_km(F.col(lat), F.col(lng), F.col("__mlat"), F.col("__mlng")) <= F.lit(max_km)
    marked = points.join(medians, key, "inner").withColumn("__near", near)
    groups = marked.groupBy(key).agg(F.max(F.col("__near").cast("int")).alias("__any_near"))
    return (marked.join(groups, key, "inner")
            .where(F.col("__near") | (F.col("__any_near") == 0))
            .select(*points.columns))
