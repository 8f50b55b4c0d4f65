"""Surrogate-key lookups: plain, role-playing, as-of (Type 2), through a bridge, and the UNKNOWN member.

Every lookup is a LEFT join from the fact side: a miss gives NULL and the row count never changes, because the
dimension side is unique on the join key. The join algorithm is left to Spark: dimensions whose measured size is
under the broadcast threshold are broadcast by adaptive execution, larger ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions.expressions import OPEN_END_DATE

UNKNOWN_KEY = -1


def lookup_key(df: DataFrame, dim: DataFrame, on: Mapping[str, str], key: str, alias: str | None = None,
               extra: Sequence[str] = ()) -> DataFrame:
    """Left equi-join from natural key(s) to the dimension's surrogate ``key`` (``on`` maps fact -> dim column)."""
    alias = alias or key
    d = dim.select(*[F.col(v).alias(f"_lk_{i}") for i, v in enumerate(on.values())],
                   F.col(key).alias(alias), *[F.col(e) for e in extra])
    cond = [df[k] == d[f"_lk_{i}"] for i, k in enumerate(on.keys())]
    return df.join(d, cond, "left").drop(*[f"_lk_{i}" for i in range(len(on))])


def lookup_roles(df: DataFrame, dim: DataFrame, dim_column: str, key: str, roles: Mapping[str, str]) -> DataFrame:
    """One dimension in several roles, e.g. origin and destination airport: ``roles`` maps output key -> fact column."""
    out = df
    for alias, fact_col in roles.items():
        out = lookup_key(out, dim, {fact_col: dim_column}, key, alias)
    return out


def lookup_as_of(df: DataFrame, dim: DataFrame, on: str, date_col: str, key: str, alias: str | None = None,
                 start: str = "effective_start_date", end: str = "effective_end_date",
                 extra: Mapping[str, str] | None = None) -> DataFrame:
    """Left range join to the version valid on ``date_col``: ``start <= date <= coalesce(end, 9999-12-31)``.

    Planned as an equi-join on ``on`` with a residual range filter (no nested loop). Versions of one natural key
    never overlap (see ``check_scd2_integrity``), so at most one version matches.
    """
    alias = alias or key
    extra = dict(extra or {})
    d = dim.select(F.col(on).alias("_ao_key"), F.col(start).alias("_ao_start"),
                   F.coalesce(F.col(end), F.lit(OPEN_END_DATE).cast("date")).alias("_ao_end"),
                   F.col(key).alias(alias), *[F.col(v).alias(k) for k, v in extra.items()])
    cond = [df[on] == d["_ao_key"], df[date_col] >= d["_ao_start"], df[date_col] <= d["_ao_end"]]
    return df.join(d, cond, "left").drop("_ao_key", "_ao_start", "_ao_end")


def exists_in(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that have a match in ``other`` (a decorrelated ``EXISTS``). If ``df`` is partitioned by one of the columns and
    ``other`` is small and filtered, Spark reads only the partitions that ``other`` names."""
    return df.join(other.select(*on), list(on), "left_semi")


def lookup_route(df: DataFrame, dim_route: DataFrame, route_col: str = "route_id") -> DataFrame:
    """``route_id`` -> ``route_key`` by equality on the route's natural key."""
    return lookup_key(df, dim_route, {route_col: "route_id"}, "route_key")


def members_via_bridge(bridge: DataFrame, dim: DataFrame, natural_key: str, attributes: Sequence[str], key: str) -> DataFrame:
    """Find the members of a dimension that lacks its natural key, through a bridge: the cleaned table that it was built from.

    A member is a candidate for a natural key if it equals the key's row in every attribute (NULLs are equal). Returns per row of
    ``bridge`` the natural key, the number of ``candidates`` and ``key``, which is NULL unless there is exactly one, so a lookup
    never guesses. Members are counted per set of attributes first, so ones that look alike are not multiplied."""
    counted = dim.groupBy(*[F.col(a).alias(f"_m_{a}") for a in attributes]).agg(
        F.count(F.lit(1)).alias("candidates"), F.min(key).alias("_first"))
    same = [F.col(a).eqNullSafe(F.col(f"_m_{a}")) for a in attributes]
    return bridge.select(natural_key, *attributes).join(counted, same, "left").select(
        natural_key, F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_first")).alias(key))


def link_parent_fact(child: DataFrame, parent: DataFrame, on: str, key: str) -> DataFrame:
    """Child-to-parent fact link (e.g. event to flight); NULL while the parent is not loaded yet. Rows without a parent id skip
    the join, so they never meet in one task."""
    linked = lookup_key(child.where(F.col(on).isNotNull()), parent, {on: on}, key)
    return linked.unionByName(child.where(F.col(on).isNull()).withColumn(key, F.lit(None).cast(parent.schema[key].dataType)))


def match_history(history: DataFrame, flights: DataFrame, keys: Sequence[str], key: str) -> DataFrame:
    """Link archive rows to the one flight with the same ``keys``; NULL when none, several, or a key is NULL.

    Flights are first reduced per key to a count and the smallest key, so the join is one-to-one.
    """
    unique = (flights.where(F.lit(True)).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias(key))
              .where(F.col("_n") == 1).drop("_n"))
    for k in keys:
        unique = unique.where(F.col(k).isNotNull())
    return lookup_key(history, unique, {k: k for k in keys}, key)


def default_unknown_member(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Point unresolved keys at the UNKNOWN member (key -1)."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(UNKNOWN_KEY).cast(df.schema[k].dataType)) for k in keys})


def add_unknown_member(dim: DataFrame, key: str, label_cols: Sequence[str], run_ts=None) -> DataFrame:
    """Add the UNKNOWN row (key -1, labels 'UNKNOWN') to a dimension unless it already has one."""
    spark = dim.sparkSession
    values = {}
    for f in dim.schema.fields:
        if f.name == key:
            values[f.name] = F.lit(UNKNOWN_KEY).cast(f.dataType)
        elif f.name in label_cols:
            values[f.name] = F.lit("UNKNOWN").cast(f.dataType)
        elif f.name in ("dw_created_ts", "dw_updated_ts") and run_ts is not None:
            values[f.name] = F.lit(run_ts).cast(f.dataType)
        else:
            values[f.name] = F.lit(None).cast(f.dataType)
    unknown = spark.range(1).select(*[v.alias(k) for k, v in values.items()])
    missing = unknown.join(dim.select(key), key, "left_anti")
    return dim.unionByName(missing)


def operator_as_of(df: DataFrame, dim_aircraft: DataFrame, tail_col: str, date_col: str) -> DataFrame:
    """The aircraft version valid on the date, with its operator: adds ``aircraft_key`` and ``operator_airline_key``."""
    return lookup_as_of(df, dim_aircraft, tail_col, date_col, "aircraft_key",
                        extra={"operator_airline_key": "operator_airline_key"})
