"""Keep-the-latest, surrogate keys, upserts and appends for tables stored as plain Parquet.

Upserts are full outer joins with presence markers on each side, never ``coalesce(source, target)``, so a NULL in the
source overwrites a value. Surrogate keys are dense and stable: a new row's key is the old maximum plus the rank of
the row among the new rows, computed over range partitions so that no single task numbers the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions.expressions import _c
from aerostar.session import shared_root

INSERT, UPDATE, KEEP = "INSERT", "UPDATE", "KEEP"
ACTION = "_action"


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def latest_per_key(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first row by ``order`` (write ``F.desc(...)`` for newest first).

    Remaining ties are broken on every column, so exact repeats count once and the choice never depends on
    partitioning. ``row_number() == 1`` is planned with a partial per-group limit before the shuffle, so a hot key
    sends at most one row per map task.
    """
    tiebreak = [F.col(c).asc_nulls_first() for c in df.columns]
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*_order_cols(order), *tiebreak)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# ``monotonically_increasing_id`` holds the partition id above the lower 33 bits and the row's position below.
_POSITION_BITS = 33


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order: Sequence[str],
    start_after: int = 0,
    key_type: str = "bigint",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = ``start_after`` + the 1-based rank of the row by ``order`` (which must be unique).

    A distributed rank: the rows are range-partitioned on ``order`` (so a hot date or id prefix is split over many
    partitions by sampled bounds) and sorted within each partition; the position of every row in its partition is
    fixed by a reliable checkpoint; a running sum over the per-partition counts (one small row per partition,
    broadcast) gives each partition's offset. The key is offset + position + 1, which equals one global
    ``row_number`` whatever the bounds, so it does not depend on partitioning or on retries.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(o).asc_nulls_first() for o in order]
    pid = F.spark_partition_id()
    placed = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).select(
        "*", pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)).alias("_pos")).checkpoint()
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    keyed = placed.join(F.broadcast(offsets), "_pid")
    return keyed.withColumn(key_col, (F.lit(int(start_after)) + F.col("_off") + F.col("_pos") + 1).cast(key_type)) \
        .drop("_pid", "_pos", "_off")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing surrogate key (0 for an empty table); one scalar comes back to the driver."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    key_col: str,
    key_order: Sequence[str],
    run_ts,
    columns: Sequence[str],
    match_on: Sequence[tuple[str, str]] | None = None,
    key_type: str = "bigint",
    start_after: int | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``.

    Matched rows take every source value (NULLs included) but keep their ``key_col`` and ``dw_created_ts``; new rows
    get keys above the current maximum ranked by ``key_order``; target rows without a match are kept as they are.
    Nothing is deleted. ``on`` lists equality keys; ``match_on`` instead gives (source, target) column pairs
    compared NULL-safely, for keys built from nullable parts. The result has ``columns`` plus an ``_action``
    column (INSERT, UPDATE or KEEP), which :func:`observed_counts` counts during the write.

    ``source`` has one row per key. It is read twice, first for the keys of new rows alone, so pass a stored table if it comes
    from a long plan.
    """
    pairs = match_on if match_on is not None else [(k, k) for k in on]

    def matches(left: DataFrame, right: DataFrame, names: Sequence[tuple[str, str]]) -> list[Column]:
        if match_on is None:
            return [left[a] == right[b] for a, b in names]
        return [left[a].eqNullSafe(right[b]) for a, b in names]

    attrs = [c for c in columns if c not in (key_col, "dw_created_ts", "dw_updated_ts")]
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    known = t.select(*[f"t__{b}" for _, b in pairs])
    new = s.join(known, matches(s, known, [(f"s__{a}", f"t__{b}") for a, b in pairs]), "left_anti")
    base = max_key(target, key_col) if start_after is None else start_after
    narrow = dict.fromkeys([*[f"s__{c}" for c in key_order], *[f"s__{a}" for a, _ in pairs]])
    keys = assign_surrogate_keys(new.select(*narrow), "_new_key", [f"s__{c}" for c in key_order], base, key_type)
    keys = keys.select("_new_key", *[F.col(f"s__{a}").alias(f"k__{a}") for a, _ in pairs])
    s = s.join(keys, matches(s, keys, [(f"s__{a}", f"k__{a}") for a, _ in pairs]), "left")
    j = s.join(t, matches(s, t, [(f"s__{a}", f"t__{b}") for a, b in pairs]), "full_outer")
    in_s, in_t = F.coalesce(F.col("_in_s"), F.lit(False)), F.coalesce(F.col("_in_t"), F.lit(False))
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return j.select(
        *[F.when(in_s, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c) for c in attrs],
        F.coalesce(f"t__{key_col}", "_new_key").alias(key_col),
        F.when(in_t, F.col("t__dw_created_ts")).otherwise(ts).alias("dw_created_ts"),
        F.when(in_s, ts).otherwise(F.col("t__dw_updated_ts")).alias("dw_updated_ts"),
        F.when(in_s & in_t, F.lit(UPDATE)).when(in_s, F.lit(INSERT)).otherwise(F.lit(KEEP)).alias(ACTION),
    ).select(*columns, ACTION)


def append_new(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Source rows whose key is not yet in the target; re-sent rows are ignored."""
    return source.join(target.select(*key), list(key), "left_anti")


def observed_counts(df: DataFrame, name: str, key_col: str | None = None):
    """Attach an observation that counts inserts and updates, and finds the highest key, while ``df`` is written."""
    from pyspark.sql import Observation

    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count_if(F.col(ACTION) == INSERT).alias("rows_inserted"),
        F.count_if(F.col(ACTION) == UPDATE).alias("rows_updated"),
        F.max(F.col(key_col) if key_col else F.lit(None)).alias("last_key"),
    )
    return observed, obs


__all__ = [
    "latest_per_key", "assign_surrogate_keys", "max_key", "merge_upsert", "append_new", "observed_counts", "INSERT", "UPDATE", "KEEP", "ACTION", "_c",
]


def latest_by_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  count_as: str | None = None) -> DataFrame:
    """Keep one row per key: the row with the greatest ``order`` tuple (NULLs lowest), as one aggregation.

    Rows are combined in every map task before the shuffle, so a hot key sends at most one row from each. Every column takes part
    in the ordering, so the choice is total and does not depend on partitioning. The row is its own ordering: each value is kept,
    shuffled and sorted once. ``count_as`` adds the number of input rows per key.
    """
    others = [c for c in df.columns if c not in keys]
    first = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str) and o in others}
    place = {c: first.get(c, f"_r{i}") for i, c in enumerate(others)}
    row = F.struct(*[(F.col(o) if isinstance(o, str) else _c(o)).alias(f"_o{i}") for i, o in enumerate(order)],
                   *[F.col(c).alias(place[c]) for c in others if c not in first])
    aggs = [F.max(row).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_best.{place[c]}").alias(c) for c in others], *([count_as] if count_as else []))
