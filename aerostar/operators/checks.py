"""Data-quality checks. Each returns its findings as a small DataFrame, computed in one pass where it can be."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from aerostar.contracts import Contract
from aerostar.functions.expressions import OPEN_END_DATE, hours_between


def group_having(df: DataFrame, keys: Sequence[str | Column], min_count: int = 2) -> DataFrame:
    """Key values occurring on at least ``min_count`` rows, with ``row_count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= min_count)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL count and total rows, from a single aggregate then an unpivot."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                                for i, c in enumerate(columns)]))
    return agg.select(stack.alias("s"), "_rows").select(
        "s.column_name", F.col("s.null_count").cast("bigint").alias("null_count"),
        F.col("_rows").cast("bigint").alias("row_count"))


def assert_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per column: ``PASS`` or ``FAIL: <n> NULL(s) found in <table>.<column>``."""
    counts = null_counts(df, columns)
    return counts.select(
        F.lit(table).alias("table_name"), "column_name",
        F.when(F.col("null_count") == 0, F.lit("PASS")).otherwise(F.concat(
            F.lit("FAIL: "), F.col("null_count").cast("string"), F.lit(" NULL(s) found in "), F.lit(table),
            F.lit("."), F.col("column_name"))).alias("result"))


def check_unique(df: DataFrame, keys: Sequence[str], check_name: str) -> DataFrame:
    """Key values on more than one row: ``check_name``, the value as text (parts joined by ``|``, NULL empty)."""
    value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return group_having(df, keys).select(F.lit(check_name).alias("check_name"), value.alias("key_value"),
                                         F.col("row_count").cast("bigint"))


def check_foreign_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                       relation: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent: one row with ``orphan_rows`` and ``orphan_values``."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    orphans = child.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(column).alias("orphan_values")) \
        .select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_values")


def check_as_of_coverage(df: DataFrame, dim: DataFrame, on: str, date_col: str, start: str = "effective_start_date",
                         end: str = "effective_end_date") -> DataFrame:
    """Rows with a natural key but no version valid on their date, with the reason.

    ``UNKNOWN_TAIL`` when the key has no version at all, ``BEFORE_FIRST_VERSION`` when the date precedes the first
    start, else ``GAP``. The range test is an equi-join on the key with a residual filter.
    """
    rows = df.where(F.col(on).isNotNull())
    d = dim.select(F.col(on).alias("_k"), F.col(start).alias("_s"),
                   F.coalesce(F.col(end), F.lit(OPEN_END_DATE).cast("date")).alias("_e"))
    missing = rows.join(d, (rows[on] == d["_k"]) & (rows[date_col] >= d["_s"]) & (rows[date_col] <= d["_e"]),
                        "left_anti")
    first = dim.groupBy(F.col(on).alias("_k")).agg(F.min(start).alias("_first"))
    out = missing.join(first, missing[on] == first["_k"], "left")
    return out.withColumn("reason", F.when(F.col("_first").isNull(), F.lit("UNKNOWN_TAIL"))
                          .when(F.col(date_col) < F.col("_first"), F.lit("BEFORE_FIRST_VERSION"))
                          .otherwise(F.lit("GAP"))).drop("_k", "_first")


def check_scd2_integrity(dim: DataFrame, key: str, start: str = "effective_start_date",
                         end: str = "effective_end_date", current: str = "is_current_flag") -> DataFrame:
    """Per key: versions overlapping an earlier one, gaps between consecutive versions, and current rows.

    Uses a running maximum of earlier ends per key (a window partitioned by the natural key, so each key's versions
    are handled in one task). Only keys with a problem are returned.
    """
    e = F.coalesce(F.col(end), F.lit(OPEN_END_DATE).cast("date"))
    w = Window.partitionBy(key).orderBy(F.col(start), e)
    prev_max_end = F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_end = F.lag(e).over(w)
    v = dim.select(key, F.col(start).alias("_s"), e.alias("_e"), F.col(current).alias("_cur"),
                   prev_max_end.alias("_pmax"), prev_end.alias("_prev"))
    per = v.groupBy(key).agg(
        F.count_if(F.col("_pmax").isNotNull() & (F.col("_s") <= F.col("_pmax"))).alias("overlaps"),
        F.count_if(F.col("_prev").isNotNull() & (F.datediff(F.col("_s"), F.col("_prev")) > 1)).alias("gaps"),
        F.count_if(F.coalesce(F.col("_cur"), F.lit(False))).alias("current_rows"))
    return per.where((F.col("overlaps") > 0) | (F.col("gaps") > 0) | (F.col("current_rows") != 1))


def check_hour_budget(df: DataFrame, parts: Sequence[str], total: float = 24) -> DataFrame:
    """Rows whose parts (NULL as 0) do not sum to ``total`` (reason TOTAL) or have a negative part (NEGATIVE)."""
    vals = [F.coalesce(F.col(p), F.lit(0).cast("decimal(10,2)")) for p in parts]
    s = vals[0]
    for v in vals[1:]:
        s = s + v
    neg = F.lit(False)
    for v in vals:
        neg = neg | (v < 0)
    out = df.withColumn("total", s.cast("decimal(12,2)"))
    return out.where((F.col("total") != F.lit(total)) | neg).withColumn(
        "reason", F.when(F.col("total") != F.lit(total), F.lit("TOTAL")).otherwise(F.lit("NEGATIVE")))


def check_dedup_ties(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Keys whose latest ``time_col`` is shared by several distinct rows (exact repeats count once)."""
    distinct_rows = df.distinct()
    w = Window.partitionBy(*keys)
    latest = distinct_rows.withColumn("_latest", F.max(time_col).over(w))
    tied = latest.where(F.col(time_col).eqNullSafe(F.col("_latest")))
    return tied.groupBy(*keys).agg(F.count(F.lit(1)).alias("tied_rows")).where(F.col("tied_rows") > 1)


def contract_rules(contract: Contract, columns: Sequence[str]) -> list[tuple[str, str, Column]]:
    """Column, rule (NOT NULL, maximum length, decimal precision) and number of values that break it, as an aggregate."""
    rules: list[tuple[str, str, Column]] = []
    for c in contract.columns:
        if c.name not in columns:
            continue
        col = F.col(c.name)
        if c.not_null:
            rules.append((c.name, "NOT_NULL", col.isNull()))
        if c.length is not None:
            rules.append((c.name, "LENGTH", F.char_length(col.cast("string")) > c.length))
        if c.dtype.startswith("decimal"):
            rules.append((c.name, "PRECISION", col.isNotNull() & col.try_cast(c.dtype).isNull()
                          | (col.isNotNull() & (col.try_cast(c.dtype) != col))))
    return [(name, rule, F.count_if(F.coalesce(broken, F.lit(False)))) for name, rule, broken in rules]


VIOLATIONS = "table_name string, column_name string, rule string, violations bigint"


def contract_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Per declared rule of the contract the number of values that break it, zeros included, from one aggregate."""
    rules = contract_rules(contract, df.columns)
    counts = df.agg(*[n.alias(f"_v{i}") for i, (_, _, n) in enumerate(rules)])
    found = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
                                         F.col(f"_v{i}").cast("bigint").alias("violations"))
                                for i, (name, rule, _) in enumerate(rules)]))
    return counts.select(found.alias("s")).select(F.lit(contract.name).alias("table_name"), "s.*")


def observe_contract(df: DataFrame, contract: Contract) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Count the same while ``df`` is written: returns the frame to write, and what gives the counts afterwards."""
    rules, seen = contract_rules(contract, df.columns), Observation()

    def counts() -> DataFrame:
        rows = [(contract.name, name, rule, seen.get[f"_v{i}"]) for i, (name, rule, _) in enumerate(rules)]
        return df.sparkSession.createDataFrame(rows, VIOLATIONS)

    return df.observe(seen, *[n.alias(f"_v{i}") for i, (_, _, n) in enumerate(rules)]), counts


def overlapping_intervals(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs of rows with the same ``key`` whose intervals overlap for a positive time, with the overlap in hours.

    Each interval is spread over the dates it touches and the pairs are joined on (key, date); a pair is kept on the
    first day of its overlap only. Only intervals active on the same day are ever compared, so a busy key never
    produces all pairs of its history.
    """
    iv = df.select(F.col(key).alias("k"), F.col(id_col).alias("id"), F.col(start).alias("s"), F.col(end).alias("e"))
    iv = iv.where(F.col("e") > F.col("s")).withColumn(
        "d", F.explode(F.sequence(F.to_date("s"), F.to_date("e"))))
    a, b = iv.alias("a"), iv.alias("b")
    pairs = a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.d") == F.col("b.d"))
                   & (F.col("a.id") < F.col("b.id")) & (F.col("a.s") < F.col("b.e")) & (F.col("b.s") < F.col("a.e")))
    ov_start = F.greatest(F.col("a.s"), F.col("b.s"))
    ov_end = F.least(F.col("a.e"), F.col("b.e"))
    pairs = pairs.where(F.col("a.d") == F.to_date(ov_start))
    return pairs.select(F.col("a.k").alias(key), F.col("a.id").alias("first_id"), F.col("b.id").alias("second_id"),
                        hours_between(ov_start, ov_end).alias("overlap_hours"))


def compare_versions(before: DataFrame, after: DataFrame, keys: Sequence[str], surrogate: str | None) -> DataFrame:
    """One row on how a table changed between two loads: rows before and after, natural keys gained and lost, and known
    keys whose surrogate key changed (NULL if the table's surrogate keys are not meant to last)."""
    def side(df: DataFrame, name: str) -> DataFrame:
        number = F.col(surrogate) if surrogate else F.lit(0)
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], number.alias(f"{name}_key"),
                         F.lit(True).alias(name))

    same = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys]
    both = side(before, "a").join(side(after, "b"), same, "full_outer")
    moved = F.count_if(F.col("a") & F.col("b") & (F.col("a_key") != F.col("b_key")))
    return both.agg(
        F.count("a").alias("rows_first"), F.count("b").alias("rows_second"),
        F.count_if(F.col("a").isNull()).alias("new_rows"), F.count_if(F.col("b").isNull()).alias("lost_rows"),
        (moved if surrogate else F.lit(None).cast("bigint")).alias("rekeyed_rows"))


def changed_days(before: DataFrame, after: DataFrame, member: str, values: Sequence[str]) -> DataFrame:
    """The days on which two versions of a daily fact differ: date_key, rows added, removed and changed, and the flights of the
    day before and after. Rows are matched by ``member`` and day and compared by ``values``; NULLs are equal."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(member).alias(f"{name}_m"), F.col("date_key").alias(f"{name}_d"),
                         F.col("flight_count").alias(f"{name}_n"), F.struct(*values).alias(name))

    same = [F.col("a_m").eqNullSafe(F.col("b_m")), F.col("a_d") == F.col("b_d")]
    only_a, only_b = F.col("b_d").isNull(), F.col("a_d").isNull()
    return side(before, "a").join(side(after, "b"), same, "full_outer").groupBy(
        F.coalesce("a_d", "b_d").alias("date_key")).agg(
        F.count_if(only_b).alias("added_rows"), F.count_if(only_a).alias("removed_rows"),
        F.count_if(~only_a & ~only_b & ~F.col("a").eqNullSafe(F.col("b"))).alias("changed_rows"),
        F.coalesce(F.sum("a_n"), F.lit(0)).alias("flights_before"), F.coalesce(F.sum("b_n"), F.lit(0)).alias("flights_after"),
    ).where("added_rows + removed_rows + changed_rows > 0")
