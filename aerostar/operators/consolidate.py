"""Consolidating feeds: milestone pivots, detail roll-ups, code resolution and precedence between providers.

Detail feeds are aggregated to their parent's grain before any join, so joining several many-row feeds never
multiplies rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.functions.expressions import norm_code


def pivot_milestones(df: DataFrame, keys: Sequence[str], kind: str, ts: str, values: Mapping[str, str],
                     message_id: str | None = None) -> DataFrame:
    """One row per key with the earliest ``ts`` of each milestone kind: ``values`` maps kind value -> output column.

    Rows of other kinds are ignored. With ``message_id``, ``message_count`` counts the distinct messages of the key.
    The pivot values are given, so no extra job is needed to discover them.
    """
    k = norm_code(kind)
    rows = df.where(k.isin(*values.keys()))
    aggs = [F.min(F.when(k == F.lit(v), F.col(ts))).alias(out) for v, out in values.items()]
    if message_id:
        aggs.append(F.count_distinct(F.col(message_id)).alias("message_count"))
    return rows.groupBy(*keys).agg(*aggs)


def rollup_details(df: DataFrame, key: str, measures: Mapping[str, Column]) -> DataFrame:
    """One row per parent key from its detail lines; ``measures`` are aggregate expressions."""
    return df.groupBy(key).agg(*[m.alias(n) for n, m in measures.items()])


def top_contributor(df: DataFrame, key: str, who: str, amount: str, out: str) -> DataFrame:
    """Per key, the ``who`` with the largest summed ``amount``; ties go to the smallest ``who``.

    Amounts are summed per (key, who) first; contributors with no amount are ignored.
    """
    per = (df.where(F.col(who).isNotNull()).groupBy(key, who).agg(F.sum(amount).alias("_total"))
           .where(F.col("_total").isNotNull()))
    best = per.groupBy(key).agg(F.max("_total").alias("_best_total"))
    winners = (per.join(best, key)
               .where(F.col("_total") == F.col("_best_total"))
               .groupBy(key).agg(F.min(who).alias(out)))
    return winners


def join_header_details(header: DataFrame, details: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join each already-aggregated detail table (one row per ``key``) to the header."""
    out = header
    for d in details:
        out = out.join(d, key, "left")
    return out


def resolve_code(df: DataFrame, column: str, master: DataFrame, result: str, candidates: Sequence[str],
                 out: str) -> DataFrame:
    """Resolve a raw code to the master's standard code by comparing it with several master code columns.

    The master is unpivoted into (candidate code, standard code, priority); a candidate that matches several
    standard codes keeps the earliest column in ``candidates``, then the smallest standard code.
    """
    stacks = [master.select(norm_code(c).alias("_cand"), F.col(result).alias("_std"), F.lit(i).alias("_prio"))
              for i, c in enumerate(candidates)]
    table = stacks[0]
    for st in stacks[1:]:
        table = table.unionByName(st)
    best = (table.where(F.col("_cand").isNotNull()).groupBy("_cand")
            .agg(F.min(F.struct("_prio", "_std")).alias("_pick"))
            .select("_cand", F.col("_pick._std").alias(out)))
    return df.join(best, norm_code(F.col(column)) == best["_cand"], "left").drop("_cand")


def coalesce_with_source(candidates: Sequence[tuple[Column, str]]) -> tuple[Column, Column]:
    """First present value by precedence, and the label of the source that supplied it."""
    value = F.coalesce(*[v for v, _ in candidates])
    source = None
    for v, label in candidates:
        source = F.when(v.isNotNull(), F.lit(label)) if source is None else source.when(v.isNotNull(), F.lit(label))
    return value, source


def consolidate_feeds(base: DataFrame, feeds: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """The base feed drives: left join each feed (already one row per key) on the same keys."""
    out = base
    for f in feeds:
        out = out.join(f, list(keys), "left")
    return out


def _joined(systems: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.filter(systems, lambda s: s.isNotNull()))), "+")


def sorted_sources(*values: Column) -> Column:
    """The distinct systems that a row's values name, sorted and joined by ``+``. A value may name several or be NULL."""
    return _joined(F.split(F.concat_ws("+", *values), r"\+"))


def concat_sources(c: Column) -> Column:
    """Aggregate: the distinct contributing systems, sorted and joined by ``+``. A value may itself name several."""
    return _joined(F.flatten(F.collect_set(F.split(c, r"\+"))))
