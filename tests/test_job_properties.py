"""Laws the scenario jobs must keep, checked against the plain loads on the small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerostar.operators.conform import filter_valid
from aerostar.plans import gold as G
from aerostar.plans import queries as Q
from aerostar.plans.warehouse import AUDIT_TABLE


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_type2_equals_replay(spark, sf):
    cols = ["aircraft_key", "tail_number", "operator_airline_key", "effective_start_date", "effective_end_date",
            "is_current_flag"]
    assert _rows(Q.scd2_merge_latest_snapshot(spark, sf), cols) == _rows(Q.load_dim_aircraft(spark, sf), cols)


def test_backfill_by_year_equals_one_load(spark, sf):
    cols = ["history_key", "history_id", "flight_key", "airline_key", "route_key", "date_key", "load_factor"]
    assert _rows(Q.backfill_history_by_year(spark, sf), cols) == _rows(Q.load_fact_flight_history(spark, sf), cols)


def test_revision_batch_counts_and_keys(spark, sf):
    w = Q._two_batches(spark, sf, "revision-law")
    log = w.audit_log(AUDIT_TABLE).where(F.col("status") == "SUCCESS").orderBy("start_ts").collect()
    assert len(log) == 2 and log[0].rows_updated == 0
    base = Q.shared_warehouse(spark, sf)
    deduped = G.dedup_flights(filter_valid(base.silver("slv_flight_operations"))).count()
    assert log[1].rows_inserted + log[1].rows_updated == deduped
    fact = w.table("fact_flight_operations")
    keys = [r.flight_key for r in fact.select("flight_key").collect()]
    assert len(keys) == len(set(keys)) == fact.select("flight_id").distinct().count()


def test_route_refresh_equals_full_rebuild_on_refreshed_dates(spark, sf):
    cols = ["route_id", "date_key", "flight_count", "delay_count", "cancel_count", "avg_delay_minutes",
            "otp_percentage"]
    refreshed = Q.refresh_route_performance_dates(spark, sf)
    full = Q.load_fact_route_performance(spark, sf)
    in_range = F.col("date_key").between(20240210, 20240214)
    assert _rows(refreshed.where(in_range), cols) == _rows(full.where(in_range), cols)
    keys = [r.route_perf_key for r in refreshed.select("route_perf_key").collect()]
    assert len(keys) == len(set(keys))


def test_stream_equals_batch_event_load(spark, sf):
    cols = ["event_id", "flight_key", "event_type_key", "date_key", "event_count"]
    assert _rows(Q.stream_fact_flight_events(spark, sf), cols) == _rows(Q.load_fact_flight_events(spark, sf), cols)


def test_unknown_member_keeps_row_count(spark, sf):
    out = Q.fact_flights_unknown_member(spark, sf)
    assert out.count() == Q.load_fact_flight_operations(spark, sf).count()
    assert out.where(F.col("airline_key").isNull() | F.col("route_key").isNull()).count() == 0


def test_gated_load_fails_before_any_write(spark, sf):
    rows = Q.gated_flight_load_failure(spark, sf).collect()
    invalid = Q.dq_gate_verdict(spark, sf).first().invalid_rows
    if invalid:
        assert [r.status for r in rows] == ["RUNNING", "FAILED"] or sorted(r.status for r in rows) == [
            "FAILED", "RUNNING"]
        failed = [r for r in rows if r.status == "FAILED"][0]
        assert str(invalid) in failed.error_message


def test_utilisation_hours_add_up(spark, sf):
    util = Q.load_fact_aircraft_utilization(spark, sf)
    zero = F.lit(0).cast("decimal(10,2)")
    total = sum((F.coalesce(F.col(c), zero) for c in
                 ["utilization_hours", "maintenance_hours", "ground_hours", "available_hours"]), zero)
    assert util.where(total != 24).count() == 0
