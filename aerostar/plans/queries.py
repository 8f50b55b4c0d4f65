"""Runnable jobs: each function takes a session and the folder of raw feeds and returns its result DataFrame.

Jobs that only read warehouse tables share one warehouse per session and feed folder (built on first use, in the
shared folder named by ``spark.checkpoint.dir``). Jobs that load into a target (reloads, revision batches, restarts,
refreshes) use a warehouse of their own so that their runs never touch each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions import expressions as X
from aerostar.operators import checks as Q
from aerostar.operators.conform import QualityGateError, filter_valid, gate_verdict
from aerostar.operators.lookups import add_unknown_member, default_unknown_member, exists_in, members_via_bridge
from aerostar.plans import gold as G
from aerostar.plans import reports as R
from aerostar.plans import silver as S
from aerostar.plans.warehouse import (AUDIT_TABLE, DEFAULT_CUTOFF, DEFAULT_RUN_TS, FLIGHT_FACT, SECOND_RUN_TS,
                                      Warehouse)
from aerostar.session import new_run_folder
from aerostar.sources.feeds import Feeds

_SHARED: dict[tuple[int, str], Warehouse] = {}


def shared_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The session's warehouse over ``sf_dir`` (built lazily, table by table)."""
    key = (id(spark.sparkContext), sf_dir)
    if key not in _SHARED:
        _SHARED[key] = Warehouse.fresh(spark, sf_dir, "shared")
    return _SHARED[key]


def forget_shared_warehouses() -> None:
    """Drop the session cache, so the next job rebuilds its tables from the raw feeds."""
    _SHARED.clear()


def _cols(df: DataFrame, names: str) -> DataFrame:
    return df.select(*[n.strip() for n in names.split(",")])


# -- Silver ------------------------------------------------------------------------------------------------------------
SLV_COLUMNS = {
    "slv_airline": "airline_code, iata_code, icao_code, airline_name, country, alliance, carrier_type, active_flag, "
                   "source_system, dq_valid_flag, dq_reject_reason",
    "slv_airport": "airport_code, iata_code, icao_code, airport_name, city, country, region, latitude, longitude, "
                   "timezone, source_system, dq_valid_flag, dq_reject_reason",
    "slv_route": "route_id, origin_airport_code, destination_airport_code, route_distance_miles, region, route_type, "
                 "domestic_international, source_system, dq_valid_flag, dq_reject_reason",
    "slv_event_type": "event_type_code, event_type_name, event_category, description, active_flag, dq_valid_flag, "
                      "dq_reject_reason",
    "slv_aircraft": "tail_number, aircraft_type, manufacturer, serial_number, delivery_date, retirement_date, "
                    "operator_airline_code, registry_country, snapshot_date, dq_valid_flag, dq_reject_reason",
    "slv_customer": "customer_id, customer_name, customer_type, country, segment, active_flag, source_system, "
                    "dq_valid_flag",
    "slv_data_product": "product_code, product_name, domain, delivery_type, description, active_flag, source_system, "
                        "dq_valid_flag",
    "slv_subscription": "subscription_id, customer_id, product_code, start_date, end_date, subscription_tier, "
                        "subscription_status, dq_valid_flag",
    "slv_flight_operations": "flight_id, schedule_id, carrier_code, flight_number, tail_number, origin_airport_code, "
                             "destination_airport_code, route_id, flight_date, scheduled_departure_ts, "
                             "actual_departure_ts, actual_departure_source, scheduled_arrival_ts, actual_arrival_ts, "
                             "actual_arrival_source, delay_minutes, taxi_out_minutes, taxi_in_minutes, "
                             "flight_distance_miles, block_hours, cancelled_flag, diverted_flag, updated_ts, "
                             "dq_valid_flag",
    "slv_flight_events": "event_id, flight_id, event_type_code, event_timestamp, producer_system, consumer_system, "
                         "message_size_bytes, event_count, dq_valid_flag",
    "slv_aircraft_maintenance": "maintenance_id, tail_number, maintenance_type, maintenance_start_ts, "
                                "maintenance_end_ts, downtime_hours, total_labor_hours, primary_technician_id, "
                                "parts_count, discrepancy_count, station_code, dq_valid_flag",
    "slv_flight_history": "history_id, carrier_code, origin_airport_code, destination_airport_code, route_id, "
                          "flight_date, delay_minutes, cancelled_flag, load_factor, data_source, dq_valid_flag",
}


def _silver_job(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return _cols(shared_warehouse(spark, sf_dir).silver(name), SLV_COLUMNS[name])
    job.__name__ = f"load_{name}"
    job.__doc__ = f"The cleaned ``{name}`` table, written to the warehouse and read back."
    return job


load_slv_airline = _silver_job("slv_airline")
load_slv_airport = _silver_job("slv_airport")
load_slv_route = _silver_job("slv_route")
load_slv_event_type = _silver_job("slv_event_type")
load_slv_aircraft = _silver_job("slv_aircraft")
load_slv_customer = _silver_job("slv_customer")
load_slv_data_product = _silver_job("slv_data_product")
load_slv_subscription = _silver_job("slv_subscription")
load_slv_flight_operations = _silver_job("slv_flight_operations")
load_slv_flight_events = _silver_job("slv_flight_events")
load_slv_aircraft_maintenance = _silver_job("slv_aircraft_maintenance")
load_slv_flight_history = _silver_job("slv_flight_history")


def latest_schedule_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest version of each scheduled leg."""
    return S.latest_schedule_legs(Feeds(spark, sf_dir))


def pivot_ooooi_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """OUT, OFF, ON and IN times per flight leg."""
    return S.ooooi_milestones(Feeds(spark, sf_dir))


def resolve_tracker_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tracker reports tied to a carrier and flight number."""
    w = shared_warehouse(spark, sf_dir)
    return S.resolve_tracker_flights(w.feeds, w.silver("slv_airline"), S.latest_schedule_legs(w.feeds))


# -- dimensions --------------------------------------------------------------------------------------------------------
DIM_COLUMNS = {
    "dim_airline": "airline_key, airline_code, airline_name, country, alliance, carrier_type, active_flag, "
                   "source_system, dw_created_ts, dw_updated_ts",
    "dim_airport": "airport_key, airport_code, airport_name, city, country, region, iata_code, icao_code, latitude, "
                   "longitude, timezone, dw_created_ts, dw_updated_ts",
    "dim_route": "route_key, route_id, origin_airport_key, destination_airport_key, route_distance_miles, region, "
                 "route_type, domestic_international, dw_created_ts, dw_updated_ts",
    "dim_event_type": "event_type_key, event_type_code, event_type_name, event_category, description, "
                      "source_system, dw_created_ts, dw_updated_ts",
    "dim_customer": "customer_key, customer_id, customer_name, customer_type, country, segment, active_flag, "
                    "dw_created_ts, dw_updated_ts",
    "dim_data_product": "product_key, product_code, product_name, domain, delivery_type, active_flag, "
                        "dw_created_ts, dw_updated_ts",
    "dim_aircraft": "aircraft_key, tail_number, aircraft_type, manufacturer, delivery_year, retirement_year, "
                    "operator_airline_key, effective_start_date, effective_end_date, is_current_flag, "
                    "dw_created_ts, dw_updated_ts",
}


def _dim_job(name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return _cols(shared_warehouse(spark, sf_dir).dim(name), DIM_COLUMNS[name])
    job.__name__ = f"load_{name}"
    job.__doc__ = f"The ``{name}`` dimension after merging its Silver source."
    return job


load_dim_airline = _dim_job("dim_airline")
load_dim_airport = _dim_job("dim_airport")
load_dim_route = _dim_job("dim_route")
load_dim_event_type = _dim_job("dim_event_type")
load_dim_customer = _dim_job("dim_customer")
load_dim_data_product = _dim_job("dim_data_product")
load_dim_aircraft = _dim_job("dim_aircraft")


def load_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The generated calendar covering every year with flights or archive rows."""
    return shared_warehouse(spark, sf_dir).dim("dim_date")


def scd2_merge_latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The aircraft dimension built from all but the newest extract, then merged with the newest one."""
    w = Warehouse.fresh(spark, sf_dir, "scd2-latest")
    snaps = w.snapshot_dates()
    w.load_dim_aircraft(snaps[:-1])
    if snaps:
        w.merge_aircraft_snapshot(snaps[-1])
    return _cols(w.dim("dim_aircraft"), "aircraft_key, tail_number, operator_airline_key, effective_start_date, "
                                         "effective_end_date, is_current_flag")


# -- facts -------------------------------------------------------------------------------------------------------------
FLIGHT_FACT_COLUMNS = ("flight_key, flight_id, date_key, airline_key, aircraft_key, route_key, origin_airport_key, "
                       "destination_airport_key, schedule_id, scheduled_departure_ts, actual_departure_ts, "
                       "scheduled_arrival_ts, actual_arrival_ts, delay_minutes, taxi_out_minutes, taxi_in_minutes, "
                       "flight_distance_miles, block_hours, cancelled_flag, diverted_flag, dw_created_ts, "
                       "dw_updated_ts")


def load_fact_flight_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flight-leg fact after one audited load into an empty target."""
    return _cols(shared_warehouse(spark, sf_dir).flights(), FLIGHT_FACT_COLUMNS)


def load_fact_flight_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The event fact after appending every valid event."""
    return _cols(shared_warehouse(spark, sf_dir).events(),
                 "event_key, event_id, flight_key, event_type_key, date_key, event_timestamp, producer_system, "
                 "consumer_system, message_size_bytes, event_count, dw_created_ts, dw_updated_ts")


def load_fact_route_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily route performance aggregate."""
    return _cols(shared_warehouse(spark, sf_dir).route_performance(),
                 "route_perf_key, route_id, date_key, route_key, flight_count, delay_count, cancel_count, "
                 "avg_delay_minutes, otp_percentage, dw_created_ts, dw_updated_ts")


UTILIZATION_OUT = ("utilization_key, tail_number, date_key, aircraft_key, operator_airline_key, flight_count, "
                   "utilization_hours, ground_hours, maintenance_hours, available_hours, total_labor_hours, "
                   "total_parts_used, total_discrepancies, average_delay_minutes")


def load_fact_aircraft_utilization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily aircraft utilisation aggregate."""
    return _cols(shared_warehouse(spark, sf_dir).utilization(), UTILIZATION_OUT)


HISTORY_OUT = ("history_key, history_id, flight_key, airline_key, route_key, date_key, delay_minutes, cancelled_flag, "
               "load_factor, data_source, dw_created_ts, dw_updated_ts")


def load_fact_flight_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The archive fact with its own airline, route and date keys."""
    return _cols(shared_warehouse(spark, sf_dir).history(), HISTORY_OUT)


def load_fact_product_subscriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The subscription fact with customer and product keys."""
    return _cols(shared_warehouse(spark, sf_dir).subscriptions(),
                 "subscription_key, subscription_id, customer_key, product_key, start_date, end_date, "
                 "subscription_tier, subscription_status, dw_created_ts, dw_updated_ts")


# -- batches, reruns and failures ----------------------------------------------------------------------------------------
def _two_batches(spark: SparkSession, sf_dir: str, label: str, mode: str = "flight_id",
                 audit_table: str = AUDIT_TABLE, cutoff=DEFAULT_CUTOFF) -> Warehouse:
    """Batch 1 from feed rows received up to ``cutoff`` at R1, then batch 2 from all rows at R2, into one target."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label=label)
    cut = base.with_feeds(base.feeds.until(cutoff), label=f"{label}-cut")
    dims = base.dims()
    w.load_flights(mode=mode, audit_table=audit_table, run_ts=DEFAULT_RUN_TS,
                   slv_flights=cut.silver("slv_flight_operations"), dims=dims)
    w.load_flights(mode=mode, audit_table=audit_table, run_ts=SECOND_RUN_TS,
                   slv_flights=base.silver("slv_flight_operations"), dims=dims)
    return w


def revision_batch_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights loaded from an early arrival cut, then upserted with the full feeds as a revision batch."""
    w = _two_batches(spark, sf_dir, "revision")
    return _cols(w.table(FLIGHT_FACT), "flight_key, flight_id, delay_minutes, cancelled_flag, actual_departure_ts, "
                                       "dw_created_ts, dw_updated_ts")


def upsert_flights_schedule_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The two-batch upsert in schedule-key mode (schedule id, else the five-column fallback)."""
    w = _two_batches(spark, sf_dir, "schedule-key", mode="schedule")
    return _cols(w.table(FLIGHT_FACT), "flight_key, schedule_id, flight_id, date_key, delay_minutes, dw_created_ts, "
                                       "dw_updated_ts")


def audited_flight_load_log(spark: SparkSession, sf_dir: str, audit_table: str = "audit_flight_loads") -> DataFrame:
    """The caller-named audit table after the two batches: RUNNING and SUCCESS rows with real counts."""
    w = _two_batches(spark, sf_dir, "audited", audit_table=audit_table)
    return w.audit_log(audit_table)


def rerun_flight_load_idempotent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same batch loaded twice: only ``dw_updated_ts`` changes."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label="rerun")
    slv, dims = base.silver("slv_flight_operations"), base.dims()
    w.load_flights(run_ts=DEFAULT_RUN_TS, slv_flights=slv, dims=dims)
    w.load_flights(run_ts=SECOND_RUN_TS, slv_flights=slv, dims=dims)
    return _cols(w.table(FLIGHT_FACT), "flight_key, flight_id, dw_created_ts, dw_updated_ts")


def _gated_load(base: Warehouse) -> Warehouse:
    """A warehouse of its own after a flight load under the ``fail`` policy."""
    w = base.with_feeds(base.feeds, label="gated")
    try:
        w.load_flights(policy="fail", slv_flights=base.silver("slv_flight_operations"), dims=base.dims())
    except QualityGateError:
        pass
    return w


def gated_flight_load_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flight load under the ``fail`` policy: aborts before any write when a source row is not valid."""
    return _cols(_gated_load(shared_warehouse(spark, sf_dir)).audit_log(),
                 "status, rows_inserted, rows_updated, error_message")


def dq_gate_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality gate's verdict on the flight source, without loading."""
    return gate_verdict(shared_warehouse(spark, sf_dir).silver("slv_flight_operations"))


def fact_flights_unknown_member(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flight fact with unresolved keys pointed at the UNKNOWN member (-1) of five dimensions."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label="unknown-member")
    for name, key, labels in [("dim_airline", "airline_key", ["airline_code", "airline_name"]),
                              ("dim_aircraft", "aircraft_key", ["tail_number"]),
                              ("dim_route", "route_key", ["route_id"]),
                              ("dim_airport", "airport_key", ["airport_code", "airport_name"])]:
        w.store.write(name, add_unknown_member(base.dim(name), key, labels, w.run_ts))
    keys = ["airline_key", "aircraft_key", "route_key", "origin_airport_key", "destination_airport_key"]
    return _cols(default_unknown_member(base.flights(), keys), "flight_id, " + ", ".join(keys))


def relink_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events loaded against the early flight fact, with their flight key resolved again at read time."""
    base = shared_warehouse(spark, sf_dir)
    cut = base.with_feeds(base.feeds.until(DEFAULT_CUTOFF), label="relink-cut")
    early = base.with_feeds(base.feeds, label="relink")
    dims = base.dims()
    early.load_flights(run_ts=DEFAULT_RUN_TS, slv_flights=cut.silver("slv_flight_operations"), dims=dims)
    early.load_events(fact_flights=early.table(FLIGHT_FACT), slv_events=base.silver("slv_flight_events"))
    early.load_flights(run_ts=SECOND_RUN_TS, slv_flights=base.silver("slv_flight_operations"), dims=dims)
    ev = early.table("fact_flight_events").select("event_id", "flight_id", F.col("flight_key").alias("stored"))
    cur = early.table(FLIGHT_FACT).select("flight_id", "flight_key")
    out = ev.join(cur, "flight_id", "left")
    return out.select("event_id", F.col("stored").alias("stored_flight_key"), "flight_key",
                      (F.col("stored").isNull() & F.col("flight_key").isNotNull()).alias("linked_late"))


def _date_range(start: dt.date, end: dt.date):
    return lambda c: c.between(F.lit(start), F.lit(end))


def refresh_route_performance_dates(spark: SparkSession, sf_dir: str, start=dt.date(2024, 2, 10),
                                    end=dt.date(2024, 2, 14)) -> DataFrame:
    """The route aggregate of an early cut, with chosen dates re-run from the full feeds."""
    base = shared_warehouse(spark, sf_dir)
    cut = base.with_feeds(base.feeds.until(DEFAULT_CUTOFF), label="route-refresh")
    cut.store.write("dim_date", base.dim("dim_date"))
    cut.store.write("dim_route", base.dim("dim_route"))
    cut.load_route_performance()
    cut.load_route_performance(_date_range(start, end), flights=base.silver("slv_flight_operations"),
                               run_ts=SECOND_RUN_TS)
    return _cols(cut.table("fact_route_performance"), "route_perf_key, route_id, date_key, flight_count, delay_count, "
                                                      "cancel_count, avg_delay_minutes, otp_percentage, dw_updated_ts")


def refresh_utilization_dates(spark: SparkSession, sf_dir: str, start=dt.date(2024, 2, 10),
                              end=dt.date(2024, 2, 14)) -> DataFrame:
    """The aircraft utilisation of an early cut, with chosen dates re-run from the full feeds."""
    base = shared_warehouse(spark, sf_dir)
    cut = base.with_feeds(base.feeds.until(DEFAULT_CUTOFF), label="util-refresh")
    cut.store.write("dim_aircraft", base.dim("dim_aircraft"))
    cut.load_utilization()
    cut.load_utilization(_date_range(start, end), flights=base.silver("slv_flight_operations"),
                         maint=base.silver("slv_aircraft_maintenance"), run_ts=SECOND_RUN_TS)
    return _cols(cut.table("fact_aircraft_utilization"), "tail_number, date_key, flight_count, utilization_hours, "
                                                         "maintenance_hours, ground_hours, available_hours")


def backfill_history_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The archive fact loaded one committed slice per year, oldest first; a restart skips finished years."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label="backfill")
    w.backfill_history(source=base.history_source())
    return _cols(w.table("fact_flight_history"), "history_key, history_id, flight_key, airline_key, route_key, "
                                                 "date_key, load_factor")


def nightly_warehouse_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every Silver table, then the dimensions, then the facts, with audit rows per load."""
    return Warehouse.fresh(spark, sf_dir, "nightly").nightly()


# -- reports -------------------------------------------------------------------------------------------------------------
def _flights(spark, sf_dir):
    return shared_warehouse(spark, sf_dir).silver("slv_flight_operations")


def airline_on_time_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """On-time performance per airline and month."""
    return R.airline_on_time_monthly(_flights(spark, sf_dir))


def airport_departure_delays_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departure delay profile per origin airport and day."""
    return R.airport_departure_delays_daily(_flights(spark, sf_dir))


def taxi_times_by_airport_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average taxi-out and taxi-in per airport and month."""
    return R.taxi_times_by_airport_monthly(_flights(spark, sf_dir))


def fleet_utilization_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly fleet utilisation per operating airline."""
    return R.fleet_utilization_monthly(shared_warehouse(spark, sf_dir).utilization())


def maintenance_by_station_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintenance volume per station and month."""
    return R.maintenance_by_station_monthly(shared_warehouse(spark, sf_dir).silver("slv_aircraft_maintenance"))


def top_delayed_routes_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most delayed routes of each month."""
    return R.top_delayed_routes_monthly(_flights(spark, sf_dir))


def event_volume_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event bus volume per event type and day."""
    w = shared_warehouse(spark, sf_dir)
    return R.event_volume_daily(w.events(), w.dim("dim_event_type"))


def message_bus_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Traffic between producing and consuming systems."""
    return R.message_bus_traffic(shared_warehouse(spark, sf_dir).silver("slv_flight_events"))


def actuals_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which provider supplied the actual departure, per airline and month."""
    return R.actuals_source_mix(_flights(spark, sf_dir))


def delay_notice_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delayed flights that received a delay notice, per airline and month."""
    w = shared_warehouse(spark, sf_dir)
    return R.delay_notice_coverage(w.flights(), w.dim("dim_airline"), w.events(), w.dim("dim_event_type"))


def history_yearly_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archived performance per airline and year."""
    return R.history_yearly_performance(shared_warehouse(spark, sf_dir).silver("slv_flight_history"))


def history_route_load_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average load factor per route and decade."""
    return R.history_route_load_factor(shared_warehouse(spark, sf_dir).silver("slv_flight_history"))


def active_subscriptions_by_product(spark: SparkSession, sf_dir: str, on=dt.date(1997, 6, 30)) -> DataFrame:
    """Subscriptions active on a date per product and tier."""
    return R.active_subscriptions_by_product(shared_warehouse(spark, sf_dir).silver("slv_subscription"), on)


# -- checks --------------------------------------------------------------------------------------------------------------
FACT_KEY_COLUMNS = ["date_key", "airline_key", "origin_airport_key", "destination_airport_key", "route_key",
                    "aircraft_key", "schedule_id"]


def assert_not_null(spark: SparkSession, sf_dir: str, table: str = FLIGHT_FACT,
                    columns=tuple(FACT_KEY_COLUMNS)) -> DataFrame:
    """PASS or a FAIL message per column of a loaded table."""
    return Q.assert_not_null(shared_warehouse(spark, sf_dir).loaded(table), table, list(columns))


def null_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL counts of the flight fact's key columns in one pass."""
    cols = ["date_key", "airline_key", "aircraft_key", "route_key", "origin_airport_key", "destination_airport_key",
            "schedule_id"]
    return Q.null_counts(shared_warehouse(spark, sf_dir).flights(), cols)


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Natural or merge keys occurring more than once in the dimensions and the flight fact."""
    w = shared_warehouse(spark, sf_dir)
    f = w.flights()
    parts = [
        Q.check_unique(w.dim("dim_airline"), ["airline_code"], "dim_airline.airline_code"),
        Q.check_unique(w.dim("dim_airport"), ["airport_code"], "dim_airport.airport_code"),
        Q.check_unique(w.dim("dim_route"), ["route_id"], "dim_route.route_id"),
        Q.check_unique(w.dim("dim_aircraft").where(F.col("is_current_flag")), ["tail_number"],
                       "dim_aircraft.tail_number"),
        Q.check_unique(f, ["flight_id"], "fact_flight_operations.flight_id"),
        Q.check_unique(f, ["schedule_id", "date_key"], "fact_flight_operations.schedule_id+date_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flight_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashed flight ids carried by several scheduled legs."""
    f = _flights(spark, sf_dir)
    agg = f.groupBy("flight_id").agg(
        F.count_distinct("schedule_id").alias("leg_count"), F.min("schedule_id").alias("first_schedule_id"),
        F.array_join(F.array_sort(F.collect_set("route_id")), ",").alias("routes"))
    return agg.where(F.col("leg_count") > 1)


def orphan_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Child rows whose reference has no parent, across the cleaned tables and the raw maintenance lines."""
    w = shared_warehouse(spark, sf_dir)
    route, flights = w.silver("slv_route"), w.silver("slv_flight_operations")
    airports, airlines = w.silver("slv_airport"), w.silver("slv_airline")
    tails = w.feeds("aircraft_registry").select(X.normalize_identifier("tail_number").alias("tail_number"))
    events, maint = w.silver("slv_flight_events"), w.silver("slv_aircraft_maintenance")
    rel = [
        (route, "origin_airport_code", airports, "airport_code", "slv_route", "slv_airport"),
        (route, "destination_airport_code", airports, "airport_code", "slv_route", "slv_airport"),
        (flights, "carrier_code", airlines, "airline_code", "slv_flight_operations", "slv_airline"),
        (flights, "origin_airport_code", airports, "airport_code", "slv_flight_operations", "slv_airport"),
        (flights, "destination_airport_code", airports, "airport_code", "slv_flight_operations", "slv_airport"),
        (flights, "route_id", route, "route_id", "slv_flight_operations", "slv_route"),
        (flights, "tail_number", tails, "tail_number", "slv_flight_operations", "slv_aircraft"),
        (events, "flight_id", flights, "flight_id", "slv_flight_events", "slv_flight_operations"),
        (events, "event_type_code", w.silver("slv_event_type"), "event_type_code", "slv_flight_events",
         "slv_event_type"),
        (maint, "tail_number", tails, "tail_number", "slv_aircraft_maintenance", "slv_aircraft"),
        (w.feeds("mro_lines"), "work_order_id", w.feeds("mro_work_orders"), "work_order_id", "mro_lines",
         "mro_work_orders"),
    ]
    out = None
    for child, c, parent, pc, ct, pt in rel:
        part = Q.check_foreign_keys(child, c, parent, pc, f"{ct}.{c}->{pt}.{pc}")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("orphan_rows") > 0)


def _dedup_source(w: Warehouse) -> DataFrame:
    return G.dedup_flights(filter_valid(w.silver("slv_flight_operations")))


def aircraft_as_of_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights naming an aircraft with no version valid on their date."""
    w = shared_warehouse(spark, sf_dir)
    out = Q.check_as_of_coverage(_dedup_source(w), w.dim("dim_aircraft"), "tail_number", "flight_date")
    return out.select("flight_id", "tail_number", "flight_date", "reason")


def scd2_integrity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aircraft whose versions overlap, leave gaps, or lack exactly one current row."""
    return Q.check_scd2_integrity(shared_warehouse(spark, sf_dir).dim("dim_aircraft"), "tail_number")


def hour_budget_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aircraft-days whose hours do not total 24 or have a negative part."""
    util = shared_warehouse(spark, sf_dir).utilization()
    out = Q.check_hour_budget(util, ["utilization_hours", "maintenance_hours", "ground_hours", "available_hours"])
    return out.select("tail_number", "date_key", "utilization_hours", "maintenance_hours", "ground_hours",
                      "available_hours", "total", "reason")


def dedup_tie_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys whose newest version is shared by several different rows."""
    w = shared_warehouse(spark, sf_dir)
    sched = Q.check_dedup_ties(w.feeds("flight_schedule"), ["schedule_id"], "received_at")
    flights = Q.check_dedup_ties(filter_valid(w.silver("slv_flight_operations")), ["flight_id"], "updated_ts")
    return sched.select(F.lit("flight_schedule").alias("source"), F.col("schedule_id").alias("key_value"),
                        "tied_rows").unionByName(
        flights.select(F.lit("slv_flight_operations").alias("source"), F.col("flight_id").alias("key_value"),
                       "tied_rows"))


AVIATION_SILVER = ["slv_airline", "slv_airport", "slv_route", "slv_event_type", "slv_aircraft",
                   "slv_flight_operations", "slv_flight_events", "slv_aircraft_maintenance", "slv_flight_history"]


def contract_violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values in the cleaned tables that break declared nullability, length or precision (zeros included)."""
    w = shared_warehouse(spark, sf_dir)
    for name in AVIATION_SILVER:
        w.silver(name)
    return w.store.read("contract_violations", slices=AVIATION_SILVER)  # counted while the tables were written


def overlapping_work_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of work orders on one aircraft whose out-of-service intervals overlap."""
    m = filter_valid(shared_warehouse(spark, sf_dir).silver("slv_aircraft_maintenance"))
    m = m.where(F.col("maintenance_start_ts").isNotNull() & F.col("maintenance_end_ts").isNotNull())
    return Q.overlapping_intervals(m, "tail_number", "maintenance_id", "maintenance_start_ts", "maintenance_end_ts")


def unresolved_tracker_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tracker reports not tied to a scheduled leg, by provider and reason."""
    w = shared_warehouse(spark, sf_dir)
    legs = S.latest_schedule_legs(w.feeds)
    trk = S.resolve_tracker_flights(w.feeds, w.silver("slv_airline"), legs)
    leg_keys = legs.select(*S.LEG_KEYS).distinct().withColumn("_leg", F.lit(True))
    t = trk.join(leg_keys, S.LEG_KEYS, "left")
    reason = F.when(F.col("resolved_by") == "NONE", F.lit("UNRESOLVED")).when(F.col("_leg").isNull(), F.lit("NO_LEG"))
    return t.select("provider", reason.alias("reason")).where(F.col("reason").isNotNull()) \
        .groupBy("provider", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def silver_reject_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows each Silver load flagged invalid or quarantined."""
    w = shared_warehouse(spark, sf_dir)
    out = None
    for name in AVIATION_SILVER:
        agg = w.silver(name).agg(F.count(F.lit(1)).alias("total_rows"),
                                 F.count_if(~F.col("dq_valid_flag")).alias("invalid_rows"))
        if name in ("slv_flight_events", "slv_flight_history"):
            q = w.quarantine(name).select(F.lit(None).cast("bigint").alias("total_rows"),
                                          F.lit(None).cast("bigint").alias("invalid_rows"),
                                          F.lit(1).alias("_q"))
            both = agg.withColumn("_q", F.lit(0)).unionByName(q)
            part = both.agg(F.max("total_rows").alias("total_rows"), F.max("invalid_rows").alias("invalid_rows"),
                            F.sum("_q").alias("quarantined_rows"))
        else:
            part = agg.withColumn("quarantined_rows", F.lit(0).cast("bigint"))
        part = part.select(F.lit(name).alias("table_name"), "total_rows", "invalid_rows",
                           F.col("quarantined_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def fact_flight_test_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sixteen flight fact test cases with violation counts and PASS or FAIL."""
    w = shared_warehouse(spark, sf_dir)
    fact, slv = w.flights(), w.silver("slv_flight_operations")
    src = _dedup_source(w)
    dims = w.dims()
    by_id = fact.join(src.select("flight_id", "carrier_code", "route_id", "origin_airport_code",
                                 "destination_airport_code", "flight_date"), "flight_id", "left")
    invalid = slv.where(~F.coalesce(F.col("dq_valid_flag"), F.lit(False))).select(
        "flight_id", F.col("schedule_id").alias("_sid"))
    inv = invalid.select(F.col("flight_id").alias("_ifid"), "_sid")
    reached = fact.join(inv, (F.col("flight_id") == F.col("_ifid")) & F.col("schedule_id").eqNullSafe(F.col("_sid")),
                        "left_semi")

    def present(df, col, dim, dim_col):
        return df.join(dim.select(F.col(dim_col).alias(col)).distinct(), col, "left_semi")

    ver = dims["dim_aircraft"].select("aircraft_key", F.col("effective_start_date").alias("_s"),
                                      F.coalesce("effective_end_date", F.lit("9999-12-31").cast("date")).alias("_e"))
    with_ver = fact.where(F.col("aircraft_key").isNotNull()).join(ver, "aircraft_key", "left")
    fdate = X.date_from_key("date_key")
    gate_passed = _gated_load(w).store.exists(FLIGHT_FACT)
    cases = {
        "TC001": invalid.agg((F.lit(gate_passed) & (F.count(F.lit(1)) > 0)).cast("int")),
        "TC002": reached.agg(F.count(F.lit(1))),
        "TC003": Q.group_having(fact, ["flight_id"]).agg(F.count(F.lit(1))),
        "TC004": Q.check_dedup_ties(filter_valid(slv), ["flight_id"], "updated_ts").agg(F.count(F.lit(1))),
        "TC005": fact.where(F.col("date_key").isNotNull()).join(dims["dim_date"].select("date_key"), "date_key",
                                                                "left_anti").agg(F.count(F.lit(1))),
        "TC006": fact.agg(F.count_if(F.col("date_key").isNull())),
        "TC007": present(by_id, "carrier_code", dims["dim_airline"], "airline_code")
        .agg(F.count_if(F.col("airline_key").isNull())),
        "TC008": fact.agg(F.count_if(F.col("airline_key").isNull())),
        "TC009": present(by_id, "route_id", dims["dim_route"], "route_id").agg(F.count_if(F.col("route_key").isNull())),
        "TC010": present(by_id, "origin_airport_code", dims["dim_airport"], "airport_code")
        .agg(F.count_if(F.col("origin_airport_key").isNull())),
        "TC011": present(by_id, "destination_airport_code", dims["dim_airport"], "airport_code")
        .agg(F.count_if(F.col("destination_airport_key").isNull())),
        "TC012": fact.agg(F.count_if(F.col("origin_airport_key").isNull()
                                     | F.col("destination_airport_key").isNull())),
        "TC013": with_ver.agg(F.count_if(F.col("_s").isNull() | (fdate < F.col("_s")) | (fdate > F.col("_e")))),
        "TC014": Q.check_as_of_coverage(src, dims["dim_aircraft"], "tail_number", "flight_date").agg(F.count(F.lit(1))),
        "TC015": Q.group_having(fact.where(F.col("schedule_id").isNotNull()), ["schedule_id", "date_key"])
        .agg(F.count(F.lit(1))),
        "TC016": fact.agg(F.count_if(F.col("schedule_id").isNull() | F.col("date_key").isNull())),
    }
    out = None
    for case_id, agg in cases.items():
        part = agg.toDF("violations").select(F.lit(case_id).alias("case_id"),
                                             F.col("violations").cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("status", F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


# -- streaming -----------------------------------------------------------------------------------------------------------
def stream_fact_flight_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The event fact loaded by a stream over the message table, resumable from its checkpoint."""
    from aerostar.sources.feeds import feed_path
    from aerostar.streaming.events import STREAM_TARGET, start_event_stream, visible_events

    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label="event-stream")
    q = start_event_stream(spark, feed_path(sf_dir, "flight_messages"), w.store, w.store.root + "/_checkpoint",
                           base.silver("slv_event_type"), base.flights(), base.dim("dim_event_type"), w.run_ts)
    q.awaitTermination()
    return _cols(visible_events(w.store, STREAM_TARGET),
                 "event_key, event_id, flight_key, event_type_key, date_key, event_count")


def stream_flight_actuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flight fact loaded without airline messages, then kept current by a stream of them."""
    from aerostar.sources.feeds import feed_path
    from aerostar.streaming.actuals import keep_fallback_times, start_actuals_stream

    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds.without("ooooi_feed"), label="actuals-stream")
    w.load_flights(slv_flights=w.silver("slv_flight_operations"), dims=base.dims())
    keep_fallback_times(w)
    start_actuals_stream(spark, feed_path(sf_dir, "ooooi_feed"), w.store, w.store.root + "/_checkpoint",
                         SECOND_RUN_TS).awaitTermination()
    return _cols(w.table(FLIGHT_FACT), "flight_key, flight_id, actual_departure_ts, actual_arrival_ts, delay_minutes, "
                                       "taxi_out_minutes, taxi_in_minutes, block_hours")


def restate_late_days(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The published days of both daily facts that late feed rows changed, after only these were replaced."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds.until(cutoff), label="restate")
    for name in ("dim_date", "dim_route", "dim_aircraft"):
        w.store.write(name, base.dim(name))
    w.load_route_performance()
    w.load_utilization()
    flights, maint = base.silver("slv_flight_operations"), base.silver("slv_aircraft_maintenance")
    return w.restate_route_performance(flights, SECOND_RUN_TS).unionByName(w.restate_utilization(flights, maint, SECOND_RUN_TS))


def retention_across_nightly_runs(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                                  before: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """The flights left, and their archive rows, after a purge and a later load of feeds that still hold the purged flights."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label="retention")
    cut = base.with_feeds(base.feeds.until(cutoff), label="retention-cut")
    dims = base.dims()
    for name in ("dim_airline", "dim_route"):
        w.store.write(name, dims[name])
    w.store.write("slv_flight_history", base.silver("slv_flight_history"))
    w.load_flights(run_ts=DEFAULT_RUN_TS, slv_flights=cut.silver("slv_flight_operations"), dims=dims)
    w.load_history()
    w.purge_flights(before)
    w.load_flights(run_ts=SECOND_RUN_TS, slv_flights=base.silver("slv_flight_operations"), dims=dims)
    w.load_history()
    archived = w.history().where("flight_key is not null").groupBy("flight_key").agg(F.count(F.lit(1)).alias("archive_rows"))
    return w.table(FLIGHT_FACT).join(archived, "flight_key", "left").select(
        "flight_id", "flight_key", "date_key", "delay_minutes", "cancelled_flag",
        F.coalesce("archive_rows", F.lit(0)).cast("bigint").alias("archive_rows"))


def rebuild_aircraft_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The aircraft dimension rebuilt from all registry extracts in one pass."""
    w = shared_warehouse(spark, sf_dir)
    extracts = S.slv_aircraft(w.feeds, w.silver("slv_airline"), w.run_ts, every_extract=True)
    return _cols(G.aircraft_versions(extracts, w.dim("dim_airline"), w.run_ts), DIM_COLUMNS["dim_aircraft"])


#: Dimensions without their natural key: Silver table, natural key, surrogate key, and the attributes that both tables have.
BRIDGED_DIMS = {
    "dim_customer": ("slv_customer", "customer_id", "customer_key",
                     ["customer_name", "customer_type", "country", "segment", "active_flag"]),
    "dim_data_product": ("slv_data_product", "product_code", "product_key",
                         ["product_name", "domain", "delivery_type", "active_flag"]),
    "dim_event_type": ("slv_event_type", "event_type_code", "event_type_key",
                       ["event_type_name", "event_category", "description"]),
}


def load_facts_through_silver_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscriptions and events loaded into dimensions without natural keys: per natural key its fact rows, how many members it may
    be, and the member taken if that is only one."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label="bridged")
    facts = {"dim_customer": base.silver("slv_subscription"), "dim_data_product": base.silver("slv_subscription"),
             "dim_event_type": base.silver("slv_flight_events")}
    out, found = None, {}
    for name, (silver, natural, key, attributes) in BRIDGED_DIMS.items():
        members = members_via_bridge(filter_valid(base.silver(silver)), base.dim(name).drop(natural), natural, attributes, key)
        w.store.write(f"{name}_members", members)
        found[name] = w.table(f"{name}_members")
        carried = filter_valid(facts[name]).where(F.col(natural).isNotNull()).groupBy(natural).agg(
            F.count(F.lit(1)).alias("fact_rows"))
        part = carried.join(found[name], natural, "left").select(
            F.lit(name).alias("dimension_name"), F.col(natural).alias("natural_key"), "fact_rows",
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), F.col(key).alias("member_key"))
        out = part if out is None else out.unionByName(part)
    subscriptions = G.subscription_source(facts["dim_customer"], found["dim_customer"], found["dim_data_product"])
    w.load_subscriptions(source=subscriptions)
    w.store.write("dim_event_type", found["dim_event_type"])
    w.load_events(w.gold_or_empty(FLIGHT_FACT), slv_events=facts["dim_event_type"])
    return out


def archived_current_flights(spark: SparkSession, sf_dir: str, since: int = 20240101) -> DataFrame:
    """Archive rows per day and route that repeat flights of the flight fact, so that long-term reports don't count them twice."""
    w = shared_warehouse(spark, sf_dir)
    flown = w.silver("slv_flight_operations").where(X.date_key("flight_date") >= since).select(
        F.year("flight_date").alias("year"), "flight_date", "route_id", "carrier_code").distinct()
    repeated = exists_in(filter_valid(w.silver("slv_flight_history")), flown, ["year", "flight_date", "route_id", "carrier_code"])
    return repeated.groupBy("flight_date", "route_id").agg(F.count(F.lit(1)).alias("archive_rows"))


# -- reports beyond the listed ones --------------------------------------------------------------------------------------
def tail_day_rotation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each aircraft's flown legs per day, in order, with turnaround minutes."""
    return R.tail_day_rotation(_flights(spark, sf_dir))


def hub_carrier_daily_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hub carrier's daily share of legs, delays and milestone messages."""
    w = shared_warehouse(spark, sf_dir)
    return R.hub_carrier_daily_share(w.silver("slv_flight_operations"), S.ooooi_milestones(w.feeds))


def route_block_time_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule padding per route and month, and how it moves."""
    return R.route_block_time_drift(_flights(spark, sf_dir))


def unmapped_flown_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flown routes that the route dimension lacks."""
    return R.unmapped_flown_routes(_flights(spark, sf_dir), shared_warehouse(spark, sf_dir).silver("slv_route"))


def knock_on_delay_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delay inherited from the aircraft's previous leg, per airline and month."""
    return R.knock_on_delay_monthly(_flights(spark, sf_dir))


def fleet_reliability_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groundings, discrepancies and labour per aircraft type and month, against legs and hours flown."""
    w = shared_warehouse(spark, sf_dir)
    return R.fleet_reliability_monthly(w.silver("slv_flight_operations"), w.silver("slv_aircraft_maintenance"),
                                       w.dim("dim_aircraft"))


def day_type_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archived traffic on business days, weekends and public holidays, per year."""
    w = shared_warehouse(spark, sf_dir)
    return R.day_type_performance(w.silver("slv_flight_history"), w.feeds("holidays"))


def route_delay_vs_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each route's share of delayed flights against the same month over the archive."""
    return R.route_delay_vs_archive(_flights(spark, sf_dir),
                                    shared_warehouse(spark, sf_dir).silver("slv_flight_history"))


def subscription_movement_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscriptions started, ended and active per tier and month, with churn."""
    return R.subscription_movement_monthly(shared_warehouse(spark, sf_dir).silver("slv_subscription"))


def schedule_change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every scheduled leg and what it changed."""
    return S.schedule_change_history(shared_warehouse(spark, sf_dir).feeds)


def purge_aged_flights(spark: SparkSession, sf_dir: str, before: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Rows and linked rows per fact and day after all flights before a date were purged."""
    base = shared_warehouse(spark, sf_dir)
    w = base.with_feeds(base.feeds, label="purge")
    facts = {FLIGHT_FACT: base.flights(), "fact_flight_events": base.events(), "fact_flight_history": base.history()}
    for name, rows in facts.items():
        w.store.write(name, rows)
    w.purge_flights(before)
    left = [w.table(name).select(F.lit(name).alias("table_name"), "date_key", "flight_key") for name in facts]
    return left[0].unionByName(left[1]).unionByName(left[2]).groupBy("table_name", "date_key").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("flight_key").alias("linked_rows"))


#: Natural keys and lasting surrogate key of the tables that a nightly run loads.
NIGHTLY_KEYS = {
    "dim_airline": (["airline_code"], "airline_key"),
    "dim_airport": (["airport_code"], "airport_key"),
    "dim_route": (["route_id"], "route_key"),
    "dim_event_type": (["event_type_code"], "event_type_key"),
    "dim_aircraft": (["tail_number", "effective_start_date"], "aircraft_key"),
    FLIGHT_FACT: (["flight_id"], "flight_key"),
    "fact_flight_events": (["event_id"], "event_key"),
    "fact_flight_history": (["history_id"], "history_key"),
    "fact_route_performance": (["route_id", "date_key"], None),
    "fact_aircraft_utilization": (["tail_number", "date_key"], None),
}


def second_nightly_run(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How each table changed when the nightly load ran again, after a first run on what was known at ``cutoff``."""
    feeds = Feeds(spark, sf_dir)
    early = Warehouse(spark, feeds.as_of(cutoff), new_run_folder(spark, "two-nights"), DEFAULT_RUN_TS)
    early.nightly()
    first = {name: early.table(name) for name in NIGHTLY_KEYS}
    late = Warehouse(spark, feeds, early.store.root, SECOND_RUN_TS)
    late.nightly()
    out = None
    for name, (keys, surrogate) in NIGHTLY_KEYS.items():
        part = Q.compare_versions(first[name], late.table(name), keys, surrogate).select(
            F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
