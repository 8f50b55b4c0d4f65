"""Audited loads: a RUNNING row before the load, then SUCCESS with counts or FAILED with the error."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerostar.sources.store import TableStore

AUDIT_SCHEMA = T.StructType([
    T.StructField("procedure_name", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("error_message", T.StringType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_audit_row(store: TableStore, audit_table: str, row: tuple) -> None:
    store.append(audit_table, store.spark.createDataFrame([row], AUDIT_SCHEMA))


def read_audit(store: TableStore, audit_table: str) -> DataFrame:
    return store.read(audit_table, AUDIT_SCHEMA)


def audited_load(
    store: TableStore,
    audit_table: str,
    target_table: str,
    procedure_name: str,
    load: Callable[[], tuple[int, int]],
) -> tuple[int, int]:
    """Run ``load`` (which returns inserted and updated counts) between audit rows; re-raise any failure.

    Nothing is logged when the audit table is the target itself, compared ignoring case.
    """
    if audit_table.lower() == target_table.lower():
        return load()
    start = _now()
    append_audit_row(store, audit_table, (procedure_name, target_table, start, None, "RUNNING", None, None, None))
    try:
        inserted, updated = load()
    except Exception as exc:
        append_audit_row(store, audit_table, (procedure_name, target_table, start, max(start, _now()), "FAILED",
                                              None, None, f"{type(exc).__name__}: {exc}"))
        raise
    append_audit_row(store, audit_table, (procedure_name, target_table, start, max(start, _now()), "SUCCESS",
                                          int(inserted), int(updated), None))
    return inserted, updated
