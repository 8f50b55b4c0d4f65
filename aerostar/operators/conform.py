"""Projection, typing, defaults and data-quality flags (the conformance step of every load)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.contracts import NOW, Contract
from aerostar.functions.expressions import reject_reason


class QualityGateError(RuntimeError):
    """Raised when a load's source holds rows that are not flagged valid and the policy is ``fail``."""

    def __init__(self, invalid_rows: int, total_rows: int):
        super().__init__(f"quality gate failed: {invalid_rows} of {total_rows} source rows are not flagged valid")
        self.invalid_rows = invalid_rows
        self.total_rows = total_rows


def apply_defaults(df: DataFrame, contract: Contract, run_ts=None) -> DataFrame:
    """Add omitted contract columns with their declared default (the run time for ``now``), else NULL.

    A column that is present keeps its values, NULLs included: an explicit NULL is not an omission.
    """
    missing = {}
    for col in contract.all_columns:
        if col.name in df.columns:
            continue
        if col.default is NOW:
            missing[col.name] = F.lit(run_ts).cast("timestamp_ntz")
        else:
            missing[col.name] = F.lit(col.default).cast(col.spark_type)
    return df.withColumns(missing) if missing else df


def cast_to_contract(df: DataFrame, contract: Contract, run_ts=None) -> DataFrame:
    """Select the contract's columns in declared order, cast to their types, defaults filled for omitted ones."""
    full = apply_defaults(df, contract, run_ts)
    return full.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in contract.all_columns])


def filter_valid(df: DataFrame, flag: str = "dq_valid_flag") -> DataFrame:
    """Rows whose flag is TRUE; FALSE and NULL are dropped."""
    return df.where(F.coalesce(F.col(flag), F.lit(False)))


def gate_verdict(df: DataFrame, flag: str = "dq_valid_flag") -> DataFrame:
    """One row: total rows, rows whose flag is not TRUE (NULL included), and PASS or FAIL."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.coalesce(F.col(flag), F.lit(False))).alias("invalid_rows"),
    ).withColumn("verdict", F.when(F.col("invalid_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def dq_gate(df: DataFrame, flag: str = "dq_valid_flag", policy: str = "filter") -> DataFrame:
    """Apply the quality policy before anything is written.

    ``fail`` counts the rows not flagged TRUE in one aggregate and raises :class:`QualityGateError` when there is
    any; ``filter`` keeps only the valid rows.
    """
    if policy == "fail":
        row = gate_verdict(df, flag).first()
        if row["invalid_rows"]:
            raise QualityGateError(int(row["invalid_rows"]), int(row["total_rows"]))
        return df
    if policy == "filter":
        return filter_valid(df, flag)
    raise ValueError(f"unknown policy {policy!r}")


def flag_rejects(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    """Keep every row; ``dq_valid_flag`` is FALSE when any check holds and ``dq_reject_reason`` names them."""
    reason = reject_reason(*checks)
    return df.withColumn("dq_reject_reason", reason).withColumn("dq_valid_flag", F.col("dq_reject_reason").isNull())


def out_of_range(c: Column, low, high) -> Column:
    """TRUE for a present value outside ``low..high`` (bounds inclusive)."""
    return c.isNotNull() & ~c.between(F.lit(low), F.lit(high))


def validate_references(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str,
                        null_ok: bool = False, parent_unique: bool = False) -> DataFrame:
    """Add boolean ``flag``: TRUE when ``column`` is found among the parent's keys (a NULL reference passes only
    with ``null_ok``).

    The parent side is reduced to its distinct keys first (skipped when ``parent_unique`` says the parent already
    has one row per key), so the left join cannot fan out.
    """
    keys = parent.select(F.col(parent_column).alias("_ref_key")).where(F.col("_ref_key").isNotNull())
    if not parent_unique:
        keys = keys.distinct()
    joined = df.join(keys.withColumn("_ref_hit", F.lit(True)), df[column] == keys["_ref_key"], "left")
    hit = F.coalesce(F.col("_ref_hit"), F.lit(False))
    return joined.withColumn(flag, (F.col(column).isNull() | hit) if null_ok else hit).drop("_ref_key", "_ref_hit")
