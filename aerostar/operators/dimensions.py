"""Dimension maintenance: the generated calendar, Type 1 overwrite and Type 2 versioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions import expressions as X
from aerostar.operators.merge import ACTION, INSERT, KEEP, UPDATE, assign_surrogate_keys, merge_upsert


def build_calendar(span: DataFrame, fiscal_start_month: int = 4, holidays: DataFrame | None = None) -> DataFrame:
    """One row per date from ``span.start`` to ``span.end`` (a one-row DataFrame), with the 12 calendar columns.

    The span comes from the data (e.g. whole years around the loaded dates), so the calendar is generated by
    ``explode(sequence(...))`` without any fixed list. ``holidays`` has a ``holiday_date`` column.
    """
    days = span.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("date"))
    if holidays is not None:
        h = holidays.select(F.col("holiday_date").alias("date")).distinct().withColumn("_hol", F.lit(True))
        days = days.join(h, "date", "left")
    else:
        days = days.withColumn("_hol", F.lit(False))
    flags = X.business_day_flags("date", "_hol")
    return days.select(
        X.date_key("date").alias("date_key"), "date",
        *[v.alias(k) for k, v in X.date_parts("date").items()],
        *[v.alias(k) for k, v in X.fiscal_period("date", fiscal_start_month).items()],
        flags["is_weekend_flag"].alias("is_weekend_flag"), flags["business_day_flag"].alias("business_day_flag"),
        flags["holiday_flag"].alias("holiday_flag"))


def scd1_merge(dim: DataFrame, source: DataFrame, natural_key: str, key_col: str, run_ts,
               columns: Sequence[str], key_order: Sequence[str] | None = None,
               start_after: int | None = None) -> DataFrame:
    """Type 1: overwrite attributes in place, keep surrogate keys and ``dw_created_ts``, add new members above the
    current maximum key in natural-key order. Nothing is deleted."""
    return merge_upsert(dim, source, [natural_key], key_col, list(key_order or [natural_key]), run_ts, columns,
                        key_type="int", start_after=start_after)


def validity_intervals(df: DataFrame, key: str, start: str, end: str = "effective_end_date",
                       current: str = "is_current_flag") -> DataFrame:
    """End each version the day before the next version's start; the last version is open and current."""
    w = Window.partitionBy(key).orderBy(F.col(start))
    nxt = F.lead(F.col(start)).over(w)
    return df.withColumn(end, F.date_sub(nxt, 1)).withColumn(current, nxt.isNull())


class StaleSnapshotError(ValueError):
    """A Type 2 load is older than the start of a current version."""


def scd2_merge(dim: DataFrame, source: DataFrame, natural_key: str, tracked: Sequence[str],
               attrs: Sequence[str], load_date, run_ts, key_col: str, columns: Sequence[str]) -> DataFrame:
    """Type 2 merge of one load dated ``load_date``.

    * a new member gets a version starting ``load_date``;
    * a change in a ``tracked`` column (NULLs equal) ends the current version the day before ``load_date`` and opens
      a new current version with a new key, unless the current version starts on ``load_date`` itself, in which
      case it is updated in place (a version can never end before it starts);
    * any other change overwrites the current version; members absent from the load are untouched.

    New keys continue after the current maximum in natural-key order. Raises :class:`StaleSnapshotError` when the
    load is older than the start of any current version, as loads must be replayed in the order of their dates.
    """
    ld = F.lit(load_date).cast("date")
    ts = F.lit(run_ts).cast("timestamp_ntz")
    cur = dim.where(F.col("is_current_flag"))
    past = dim.where(~F.col("is_current_flag"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in [natural_key, *attrs]], F.lit(True).alias("_in_s"))
    c = cur.select(*[F.col(x).alias(f"c__{x}") for x in cur.columns], F.lit(True).alias("_in_c"))
    j = s.join(c, s[f"s__{natural_key}"] == c[f"c__{natural_key}"], "full_outer")
    in_s, in_c = F.coalesce(F.col("_in_s"), F.lit(False)), F.coalesce(F.col("_in_c"), F.lit(False))
    changed = in_s & in_c & ~_all_equal(tracked)
    # One pass for both scalars: the newest key is always held by a current version.
    stats = j.agg(F.count_if(in_c & (F.col("c__effective_start_date") > ld)).alias("stale"),
                  F.max(f"c__{key_col}").alias("top")).first()
    if stats["stale"]:
        raise StaleSnapshotError(f"load of {load_date} is older than a current version's start")
    top = int(stats["top"] or 0)
    versioned = changed & (F.col("c__effective_start_date") < ld)
    src_attrs = {a: F.col(f"s__{a}") for a in attrs}
    cur_attrs = {a: F.col(f"c__{a}") for a in attrs}

    # Current rows: kept, overwritten, or expired.
    cur_rows = j.where(in_c).select(
        F.col(f"c__{natural_key}").alias(natural_key),
        *[F.when(in_s & ~versioned, src_attrs[a]).otherwise(cur_attrs[a]).alias(a) for a in attrs],
        F.col(f"c__{key_col}").alias(key_col),
        F.col("c__effective_start_date").alias("effective_start_date"),
        F.when(versioned, F.date_sub(ld, 1)).otherwise(F.col("c__effective_end_date")).alias("effective_end_date"),
        (~versioned).alias("is_current_flag"),
        F.col("c__dw_created_ts").alias("dw_created_ts"),
        F.when(in_s, ts).otherwise(F.col("c__dw_updated_ts")).alias("dw_updated_ts"),
        F.when(in_s, F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias(ACTION))
    # New versions: new members and versioned changes.
    new_rows = j.where(in_s & (~in_c | versioned)).select(
        F.col(f"s__{natural_key}").alias(natural_key), *[src_attrs[a].alias(a) for a in attrs],
        ld.alias("effective_start_date"), F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current_flag"), ts.alias("dw_created_ts"), ts.alias("dw_updated_ts"),
        F.lit(INSERT).alias(ACTION))
    new_rows = assign_surrogate_keys(new_rows, key_col, [natural_key], top, "int")
    past_rows = past.withColumn(ACTION, F.lit(KEEP))
    return past_rows.unionByName(cur_rows, allowMissingColumns=True).unionByName(
        new_rows, allowMissingColumns=True).select(*columns, ACTION)


def _all_equal(tracked: Sequence[str]):
    cond = F.lit(True)
    for t in tracked:
        cond = cond & F.col(f"s__{t}").eqNullSafe(F.col(f"c__{t}"))
    return cond
