"""Gold builders: dimension sources, fact rows with their surrogate-key lookups, and the daily aggregates.

These functions are pure (DataFrames in, DataFrames out); :mod:`aerostar.plans.warehouse` reads and writes the
tables around them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.contracts import GOLD
from aerostar.functions import expressions as X
from aerostar.operators.dimensions import validity_intervals
from aerostar.operators.conform import dq_gate, filter_valid
from aerostar.operators.consolidate import concat_sources, sorted_sources
from aerostar.operators.lookups import (link_parent_fact, lookup_as_of, lookup_key, lookup_roles, lookup_route,
                                       match_history, operator_as_of)
from aerostar.operators.merge import append_new, assign_surrogate_keys, latest_per_key, max_key, merge_upsert

DELAY_THRESHOLD = 15
HOURS_PER_DAY = 24


class MissingDateKeyError(RuntimeError):
    """Flights whose date has no row in the calendar; the load stops before writing."""


# -- dimension sources -----------------------------------------------------------------------------------------------
def dim_airline_source(slv_airline: DataFrame) -> DataFrame:
    return filter_valid(slv_airline).select("airline_code", "airline_name", "country", "alliance", "carrier_type",
                                            "active_flag", "source_system")


def dim_airport_source(slv_airport: DataFrame) -> DataFrame:
    return filter_valid(slv_airport).select("airport_code", "airport_name", "city", "country", "region", "iata_code",
                                            "icao_code", "latitude", "longitude", "timezone", "source_system")


def dim_route_source(slv_route: DataFrame, dim_airport: DataFrame) -> DataFrame:
    src = filter_valid(slv_route)
    src = lookup_roles(src, dim_airport, "airport_code", "airport_key",
                       {"origin_airport_key": "origin_airport_code",
                        "destination_airport_key": "destination_airport_code"})
    return src.select("route_id", "origin_airport_key", "destination_airport_key", "route_distance_miles", "region",
                      "route_type", "domestic_international", "source_system")


def dim_event_type_source(slv_event_type: DataFrame) -> DataFrame:
    return filter_valid(slv_event_type).select("event_type_code", "event_type_name", "event_category", "description",
                                               F.lit("EVENT_REF").alias("source_system"))


def dim_customer_source(slv_customer: DataFrame) -> DataFrame:
    return filter_valid(slv_customer).select(
        "customer_id", "customer_name", "customer_type", "country", "segment", "active_flag", "source_system",
        F.col("customer_id").cast("bigint").alias("_order"))


def dim_product_source(slv_product: DataFrame) -> DataFrame:
    return filter_valid(slv_product).select(
        "product_code", "product_name", "domain", "delivery_type", "description", "active_flag", "source_system",
        F.col("product_code").cast("bigint").alias("_order"))


AIRCRAFT_ATTRS = ["aircraft_type", "manufacturer", "delivery_year", "retirement_year", "operator_airline_key",
                  "operator_airline_code", "source_system"]


def dim_aircraft_source(slv_aircraft: DataFrame, dim_airline: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    src = filter_valid(slv_aircraft).select(
        *keep, "tail_number", "aircraft_type", "manufacturer", F.year("delivery_date").cast("smallint").alias("delivery_year"),
        F.year("retirement_date").cast("smallint").alias("retirement_year"), "operator_airline_code",
        F.lit("REGISTRY").alias("source_system"))
    return lookup_key(src, dim_airline, {"operator_airline_code": "airline_code"}, "airline_key",
                      "operator_airline_key")


def aircraft_versions(slv_aircraft: DataFrame, dim_airline: DataFrame, run_ts) -> DataFrame:
    """All versions of the aircraft dimension from all registry extracts in one pass, e.g. to rebuild it.

    A version begins where an aircraft first appears or has another operator than in its previous extract, and keeps the newest
    attributes seen in it. The rows equal those of one merge per extract, keys included, as these number new versions by date and
    tail number."""
    extracts = dim_aircraft_source(slv_aircraft, dim_airline, ["snapshot_date"])
    w = Window.partitionBy("tail_number").orderBy("snapshot_date")
    same = F.lag("operator_airline_code").over(w).eqNullSafe(F.col("operator_airline_code")) & F.lag("tail_number").over(w).isNotNull()
    started = extracts.withColumn("_starts", F.when(same, 0).otherwise(1)).withColumn("_version", F.sum("_starts").over(w))
    versions = started.groupBy("tail_number", "_version").agg(
        F.min("snapshot_date").alias("effective_start_date"),
        F.max_by(F.struct(*AIRCRAFT_ATTRS), "snapshot_date").alias("_newest"))
    versions = validity_intervals(versions.select("tail_number", "effective_start_date", "_newest.*"), "tail_number",
                                  "effective_start_date")
    ts = F.lit(run_ts).cast("timestamp_ntz")
    keyed = assign_surrogate_keys(versions, "aircraft_key", ["effective_start_date", "tail_number"], key_type="int")
    return keyed.withColumns({"dw_created_ts": ts, "dw_updated_ts": ts}).select(*GOLD["dim_aircraft"].names)


def calendar_span(*date_columns: DataFrame) -> DataFrame:
    """Whole calendar years around the dates in the given one-column DataFrames (``d``)."""
    dates = date_columns[0]
    for d in date_columns[1:]:
        dates = dates.unionByName(d)
    agg = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return agg.select(F.trunc("lo", "year").alias("start"),
                      F.date_sub(F.add_months(F.trunc("hi", "year"), 12), 1).alias("end"))


# -- flight fact ----------------------------------------------------------------------------------------------------
FLIGHT_MEASURES = ["schedule_id", "scheduled_departure_ts", "actual_departure_ts", "scheduled_arrival_ts",
                   "actual_arrival_ts", "delay_minutes", "taxi_out_minutes", "taxi_in_minutes",
                   "flight_distance_miles", "block_hours", "cancelled_flag", "diverted_flag", "source_system"]


def dedup_flights(source: DataFrame, mode: str = "flight_id") -> DataFrame:
    """Newest row per flight. ``flight_id`` mode: latest ``updated_ts``, then greatest ``schedule_id``. ``schedule``
    mode (the coded loader): one row per ``coalesce(schedule_id, flight_id)``, latest ``updated_ts``, then greatest
    ``flight_id``."""
    if mode == "flight_id":
        return latest_per_key(source, ["flight_id"], [F.desc_nulls_last("updated_ts"),
                                                      F.desc_nulls_last("schedule_id")])
    if mode == "schedule":
        return latest_per_key(source, [F.coalesce(F.col("schedule_id"), F.col("flight_id"))],
                              [F.desc_nulls_last("updated_ts"), F.desc_nulls_last("flight_id")])
    raise ValueError(f"unknown key mode {mode!r}")


def flight_fact_source(slv_flights: DataFrame, dims: dict[str, DataFrame], policy: str = "filter",
                       mode: str = "flight_id", check_dates: bool = True) -> DataFrame:
    """Gate, dedup and resolve the six dimension keys of the flight fact (rows never added or dropped by lookups).

    A flight whose date is missing from the calendar raises :class:`MissingDateKeyError` before anything is written.
    """
    gated = dq_gate(slv_flights, policy=policy)
    if check_dates:
        # Only the distinct flight dates are compared with the calendar, before any dedup or lookup.
        days = gated.select(X.date_key("flight_date").alias("date_key")).distinct()
        if days.join(dims["dim_date"].select("date_key"), "date_key", "left_anti").limit(1).count():
            raise MissingDateKeyError("flights with a date that is not in dim_date")
    # Columns that the fact doesn't hold are dropped before the dedup moves the rows.
    used = {"flight_id", "updated_ts", "flight_date", "tail_number", "carrier_code", "origin_airport_code",
            "destination_airport_code", "route_id", *FLIGHT_MEASURES}
    src = dedup_flights(gated.select(*[c for c in gated.columns if c in used]), mode)
    src = src.withColumn("_dk", X.date_key("flight_date"))
    src = lookup_key(src, dims["dim_date"], {"_dk": "date_key"}, "date_key")
    src = lookup_key(src, dims["dim_airline"], {"carrier_code": "airline_code"}, "airline_key")
    src = lookup_roles(src, dims["dim_airport"], "airport_code", "airport_key",
                       {"origin_airport_key": "origin_airport_code",
                        "destination_airport_key": "destination_airport_code"})
    src = lookup_route(src, dims["dim_route"])
    src = lookup_as_of(src, dims["dim_aircraft"], "tail_number", "flight_date", "aircraft_key")
    return src.select("flight_id", "date_key", "airline_key", "aircraft_key", "route_key", "origin_airport_key",
                      "destination_airport_key", *FLIGHT_MEASURES, "tail_number", "flight_date")


FLIGHT_COLUMNS = GOLD["fact_flight_operations"].names


def merge_flights(target: DataFrame, source: DataFrame, run_ts, mode: str = "flight_id",
                  start_after: int | None = None) -> DataFrame:
    """Upsert flight rows into the fact: by ``flight_id``, or in ``schedule`` mode by schedule id with the five-column
    fallback for rows that lack one on both sides (NULL keys compared as -1, a NULL time as 1900-01-01)."""
    src = source.select(*[c for c in FLIGHT_COLUMNS if c in source.columns])
    if mode == "flight_id":
        return merge_upsert(target, src, ["flight_id"], "flight_key", ["date_key", "flight_id"], run_ts,
                            FLIGHT_COLUMNS, start_after=start_after)
    s, t = _schedule_match_columns(src), _schedule_match_columns(target)
    pairs = [(m, m) for m in SCHEDULE_MATCH]
    merged = merge_upsert(t, _pair_fallback_rows(s, t), [], "flight_key", ["date_key", "schedule_id", "flight_id"],
                          run_ts, FLIGHT_COLUMNS + SCHEDULE_MATCH, match_on=pairs, start_after=start_after)
    return merged.drop(*SCHEDULE_MATCH)


FALLBACK = ["_m_date", "_m_airline", "_m_origin", "_m_dest", "_m_dep"]
SCHEDULE_MATCH = ["_m_sid", *FALLBACK, "_m_flight"]


class AmbiguousFlightError(ValueError):
    """Flights without a schedule id share all fallback values and cannot be told apart."""


def _schedule_match_columns(df: DataFrame) -> DataFrame:
    """Derived match keys: the schedule id, or (when it is NULL) the five fallback values with sentinels, and the flight
    id, so that a shared fallback key never multiplies rows."""
    no_sid = F.col("schedule_id").isNull()
    fallback = {
        "_m_date": F.coalesce(F.col("date_key"), F.lit(X.NULL_KEY)),
        "_m_airline": F.coalesce(F.col("airline_key"), F.lit(X.NULL_KEY)),
        "_m_origin": F.coalesce(F.col("origin_airport_key"), F.lit(X.NULL_KEY)),
        "_m_dest": F.coalesce(F.col("destination_airport_key"), F.lit(X.NULL_KEY)),
        "_m_dep": F.coalesce(F.col("scheduled_departure_ts"), F.lit(X.NULL_TIME).cast("timestamp_ntz")),
        "_m_flight": F.col("flight_id"),
    }
    return df.withColumns({"_m_sid": F.col("schedule_id"), **{k: F.when(no_sid, v) for k, v in fallback.items()}})


def _pair_fallback_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Point source rows without a schedule id at the target row they update: the one with the same flight id, else the
    only other one with the same fallback values. Raises :class:`AmbiguousFlightError` if there are several.

    Rows with a schedule id have no fallback values. They skip the join, so they never meet in one task."""
    keys = [*FALLBACK, "_m_flight"]
    s = source.where("_m_sid is null").select(*keys, F.lit(True).alias("_s"))
    t = target.where("_m_sid is null").select(*keys, F.lit(True).alias("_t"))
    only_s, only_t = F.col("_t").isNull(), F.col("_s").isNull()
    left_over = s.join(t, keys, "full_outer").groupBy(*FALLBACK).agg(
        F.count_if(only_s).alias("_n_s"), F.count_if(only_t).alias("_n_t"),
        F.max(F.when(only_s, F.col("_m_flight"))).alias("_from"), F.max(F.when(only_t, F.col("_m_flight"))).alias("_to"),
    ).where("_n_s > 0 and _n_t > 0")
    if left_over.where("_n_s > 1 or _n_t > 1").limit(1).count():
        raise AmbiguousFlightError("flights without a schedule id match several flights of the fact")
    moved = left_over.select(*FALLBACK, F.col("_from").alias("_m_flight"), "_to")
    paired = source.where("_m_sid is null").join(moved, keys, "left").withColumn(
        "_m_flight", F.coalesce("_to", "_m_flight")).select(*source.columns)
    return source.where("_m_sid is not null").unionByName(paired)


# -- event fact -----------------------------------------------------------------------------------------------------
EVENT_COLUMNS = GOLD["fact_flight_events"].names


def event_fact_rows(slv_events: DataFrame, fact_flights: DataFrame, dim_event_type: DataFrame) -> DataFrame:
    """Valid events with their flight, event type and date keys; the flight key is NULL until the flight loads."""
    ev = filter_valid(slv_events)
    ev = link_parent_fact(ev, fact_flights.select("flight_id", "flight_key"), "flight_id", "flight_key")
    ev = lookup_key(ev, dim_event_type, {"event_type_code": "event_type_code"}, "event_type_key")
    return ev.withColumn("date_key", X.date_key("event_timestamp")).select(
        "event_id", "flight_id", "flight_key", "event_type_key", "date_key", "event_timestamp", "producer_system",
        "consumer_system", "message_size_bytes", "event_count", "source_system", "published_at")


def append_events(target: DataFrame, rows: DataFrame, run_ts, start_after: int | None = None) -> DataFrame:
    """New event ids only, keyed above the current maximum by (date_key, event_id), stamped with the run time."""
    new = append_new(target, rows, ["event_id"])
    base = max_key(target, "event_key") if start_after is None else start_after
    keyed = assign_surrogate_keys(new, "event_key", ["date_key", "event_id"], base)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return keyed.withColumns({"dw_created_ts": ts, "dw_updated_ts": ts}).select(*EVENT_COLUMNS)


# -- daily aggregates ------------------------------------------------------------------------------------------------
ROUTE_PERF_COLUMNS = GOLD["fact_route_performance"].names


def route_performance_rows(slv_flights: DataFrame, dim_date: DataFrame, dim_route: DataFrame, run_ts,
                           start_after: int = 0, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Per route and day: flights, delays over the threshold, cancellations, mean delay and on-time percentage."""
    f = filter_valid(slv_flights)
    agg = f.groupBy("route_id", "flight_date").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("delay_minutes") > threshold).alias("delay_count"),
        F.count_if(F.col("cancelled_flag")).alias("cancel_count"),
        X.mean_half_up("delay_minutes").alias("avg_delay_minutes"),
        concat_sources(F.col("source_system")).alias("source_system"))
    agg = agg.withColumn("otp_percentage",
                         X.percent_half_up(F.col("flight_count") - F.col("delay_count"), F.col("flight_count")))
    agg = agg.withColumn("_dk", X.date_key("flight_date"))
    agg = lookup_key(agg, dim_date, {"_dk": "date_key"}, "date_key")
    agg = lookup_route(agg, dim_route)
    agg = assign_surrogate_keys(agg, "route_perf_key", ["date_key", "route_id"], start_after)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return agg.withColumns({
        "flight_count": F.col("flight_count").cast("int"), "delay_count": F.col("delay_count").cast("int"),
        "cancel_count": F.col("cancel_count").cast("int"), "dw_created_ts": ts, "dw_updated_ts": ts,
    }).select(*ROUTE_PERF_COLUMNS)


UTILIZATION_COLUMNS = GOLD["fact_aircraft_utilization"].names


def _day_pieces(df: DataFrame, start: str, end: str) -> DataFrame:
    """Each interval cut at midnights into pieces, one per day it touches (``day``, ``s``, ``e``)."""
    days = F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end))))
    out = df.withColumn("day", days)
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    out = out.withColumns({"s": F.greatest(F.col(start), day_start), "e": F.least(F.col(end), day_end)})
    return out.where(F.col("e") > F.col("s"))


def merged_intervals(maint: DataFrame) -> DataFrame:
    """Closed work-order time per tail and day, as disjoint islands (overlapping orders merged).

    Intervals are cut into day pieces first and merged per (tail, day) by gaps-and-islands, so an aircraft with a
    long history is spread over many small groups instead of one window.
    """
    iv = maint.where(F.col("maintenance_end_ts").isNotNull() & F.col("maintenance_start_ts").isNotNull()
                     & (F.col("maintenance_end_ts") > F.col("maintenance_start_ts"))).select(
        "tail_number", "maintenance_start_ts", "maintenance_end_ts")
    iv = _day_pieces(iv, "maintenance_start_ts", "maintenance_end_ts").select("tail_number", "day", "s", "e")
    w = Window.partitionBy("tail_number", "day").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    iv = iv.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    iv = iv.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return iv.groupBy("tail_number", "day", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e")) \
        .drop("_island")


def ground_hours(flights: DataFrame, maint: DataFrame) -> DataFrame:
    """Per tail and flight date: positive gaps between consecutive flown legs (by actual departure), less the part
    of each gap under a closed work order.

    Gaps and work-order islands are both cut into day pieces and joined on (tail, day), so the overlap join is an
    equi-join on small groups and never pairs a gap with a whole fleet history.
    """
    legs = flights.where(F.col("tail_number").isNotNull() & F.col("actual_departure_ts").isNotNull()
                         & F.col("actual_arrival_ts").isNotNull())
    w = Window.partitionBy("tail_number", "flight_date").orderBy("actual_departure_ts", "actual_arrival_ts",
                                                                "schedule_id")
    gaps = legs.select("tail_number", "flight_date",
                       F.lag("actual_arrival_ts").over(w).alias("g_start"),
                       F.col("actual_departure_ts").alias("g_end"))
    gaps = gaps.where(F.col("g_start").isNotNull() & (F.col("g_end") > F.col("g_start")))
    gap_key = ["tail_number", "flight_date", "g_start", "g_end"]
    gaps = gaps.groupBy(*gap_key).agg(F.count(F.lit(1)).alias("_mult"))
    pieces = _day_pieces(gaps, "g_start", "g_end").select(*gap_key, "day", F.col("s").alias("ps"),
                                                         F.col("e").alias("pe"))
    iv = merged_intervals(maint)
    cover = pieces.join(iv, ["tail_number", "day"]).where((F.col("s") < F.col("pe")) & (F.col("e") > F.col("ps")))
    covered = cover.groupBy(*gap_key).agg(F.sum(X.elapsed_seconds(
        F.greatest("s", "ps"), F.least("e", "pe"))).alias("_covered"))
    per_gap = gaps.join(covered, gap_key, "left").select(
        "tail_number", "flight_date",
        (F.col("_mult") * (X.elapsed_seconds("g_start", "g_end") - F.coalesce(F.col("_covered"), F.lit(0))))
        .alias("_secs"))
    return per_gap.groupBy("tail_number", "flight_date").agg(
        X.half_up_div(F.sum("_secs"), F.lit(3600)).alias("ground_hours"))


def utilization_rows(slv_flights: DataFrame, slv_maint: DataFrame, dim_aircraft: DataFrame, run_ts,
                     start_after: int = 0, cover_maint: DataFrame | None = None) -> DataFrame:
    """Per tail and day: flying, maintenance, ground and available hours, keyed to the aircraft version then valid.

    ``slv_maint`` supplies the maintenance booked to each day (by start date); ``cover_maint`` (default the same)
    supplies the work orders whose time is taken out of ground time, so a refresh of some dates still sees orders that
    started earlier and run into them.
    """
    f = filter_valid(slv_flights)
    m = filter_valid(slv_maint)
    cover = filter_valid(cover_maint) if cover_maint is not None else m
    fly = f.groupBy("tail_number", "flight_date").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.sum("block_hours").alias("utilization_hours"),
        X.mean_half_up("delay_minutes").alias("average_delay_minutes"),
        concat_sources(F.col("source_system")).alias("_fly_src"))
    mnt = m.groupBy("tail_number", F.to_date("maintenance_start_ts").alias("flight_date")).agg(
        F.sum("downtime_hours").alias("maintenance_hours"), F.sum("total_labor_hours").alias("total_labor_hours"),
        F.sum("parts_count").alias("total_parts_used"), F.sum("discrepancy_count").alias("total_discrepancies"))
    day = fly.alias("a").join(mnt.alias("b"), (F.col("a.tail_number").eqNullSafe(F.col("b.tail_number")))
                              & (F.col("a.flight_date") == F.col("b.flight_date")), "full_outer").select(
        F.coalesce(F.col("a.tail_number"), F.col("b.tail_number")).alias("tail_number"),
        F.coalesce(F.col("a.flight_date"), F.col("b.flight_date")).alias("flight_date"),
        F.coalesce(F.col("flight_count"), F.lit(0)).cast("int").alias("flight_count"),
        "utilization_hours", "average_delay_minutes", "maintenance_hours", "total_labor_hours",
        F.col("total_parts_used").cast("int").alias("total_parts_used"),
        F.col("total_discrepancies").cast("int").alias("total_discrepancies"),
        sorted_sources(F.col("_fly_src"), F.when(F.col("b.flight_date").isNotNull(), F.lit("MRO"))).alias("source_system"))
    gh = ground_hours(f, cover).withColumnsRenamed({"tail_number": "_gh_tail", "flight_date": "_gh_date"})
    day = day.join(gh, (day["tail_number"] == gh["_gh_tail"]) & (day["flight_date"] == gh["_gh_date"]),
                   "left").drop("_gh_tail", "_gh_date")
    zero = F.lit(0).cast("decimal(10,2)")
    day = day.withColumn("available_hours", (
        F.lit(HOURS_PER_DAY).cast("decimal(10,2)") - F.coalesce("utilization_hours", zero)
        - F.coalesce("maintenance_hours", zero) - F.coalesce("ground_hours", zero)).cast("decimal(10,2)"))
    day = operator_as_of(day, dim_aircraft, "tail_number", "flight_date")
    day = day.withColumn("date_key", X.date_key("flight_date"))
    day = assign_surrogate_keys(day, "utilization_key", ["date_key", "tail_number"], start_after)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return day.withColumns({"dw_created_ts": ts, "dw_updated_ts": ts}).select(
        *[F.col(c.name).cast(c.spark_type).alias(c.name) for c in GOLD["fact_aircraft_utilization"].all_columns])


# -- archive and subscriptions ------------------------------------------------------------------------------------------
HISTORY_COLUMNS = GOLD["fact_flight_history"].names


def history_source(slv_history: DataFrame, dim_airline: DataFrame, dim_route: DataFrame,
                   fact_flights: DataFrame) -> DataFrame:
    """Valid archive rows with their own airline, route and date keys, and the flight when exactly one matches."""
    h = filter_valid(slv_history)
    h = lookup_key(h, dim_airline, {"carrier_code": "airline_code"}, "airline_key")
    h = lookup_route(h, dim_route)
    h = h.withColumn("date_key", X.date_key("flight_date"))
    h = match_history(h, fact_flights.select("airline_key", "route_key", "date_key", "flight_key"),
                      ["airline_key", "route_key", "date_key"], "flight_key")
    return h.select("history_id", "flight_key", "airline_key", "route_key", "date_key", "delay_minutes",
                    "cancelled_flag", "load_factor", "data_source", F.lit("ARCHIVE").alias("source_system"),
                    F.year("flight_date").alias("year"))


def merge_history(target: DataFrame, source: DataFrame, run_ts, start_after: int | None = None) -> DataFrame:
    return merge_upsert(target, source, ["history_id"], "history_key", ["date_key", "history_id"], run_ts,
                        HISTORY_COLUMNS, start_after=start_after)


def unlink_flights(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Clear ``flight_key`` where it names a removed flight. Rows without a flight skip the join, so they never meet in
    one task."""
    gone = removed.select(F.col("flight_key").alias("_gone"))
    linked = rows.where(F.col("flight_key").isNotNull()).join(gone, F.col("flight_key") == F.col("_gone"), "left")
    cleared = linked.withColumn("flight_key", F.when(F.col("_gone").isNull(), F.col("flight_key"))).drop("_gone")
    return cleared.unionByName(rows.where(F.col("flight_key").isNull()))


SUBSCRIPTION_COLUMNS = GOLD["fact_product_subscriptions"].names


def subscription_source(slv_subscription: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    s = filter_valid(slv_subscription)
    s = lookup_key(s, dim_customer, {"customer_id": "customer_id"}, "customer_key")
    s = lookup_key(s, dim_product, {"product_code": "product_code"}, "product_key")
    return s.select("subscription_id", "customer_key", "product_key", "start_date", "end_date", "subscription_tier",
                    "subscription_status", "source_system")


def merge_subscriptions(target: DataFrame, source: DataFrame, run_ts, start_after: int | None = None) -> DataFrame:
    return merge_upsert(target, source, ["subscription_id"], "subscription_key", ["subscription_id"], run_ts,
                        SUBSCRIPTION_COLUMNS, start_after=start_after)
