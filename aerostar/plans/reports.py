"""Reports over the warehouse: on-time performance, delays, taxi times, utilisation, maintenance, events, archive.

Every report is one grouped aggregate (partial aggregation before the shuffle) over a stored Silver or Gold table.
Ratios are exact decimal arithmetic rounded half up, never rounded through doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions import expressions as X
from aerostar.operators.conform import filter_valid
from aerostar.operators.lookups import lookup_as_of

DELAY_THRESHOLD = 15


def airline_on_time_monthly(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Per carrier and month: flights, cancellations, delays, and on-time percentage by the loose and strict rule.

    The loose rule counts a cancelled flight without delay as on time; the strict rule counts only flown legs with a
    known delay of at most ``threshold`` minutes.
    """
    f = filter_valid(flights)
    delay = F.col("delay_minutes")
    agg = f.groupBy("carrier_code", X.month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled_flag")).alias("cancelled"),
        F.count_if(delay > threshold).alias("delayed"),
        F.count_if(~F.col("cancelled_flag") & delay.isNotNull() & (delay <= threshold)).alias("_strict"))
    return agg.select("carrier_code", "month", "flights", "cancelled", "delayed",
                      X.percent_half_up(F.col("flights") - F.col("delayed"), F.col("flights")).alias("otp_percentage"),
                      X.percent_half_up(F.col("_strict"), F.col("flights")).alias("otp_strict"))


def airport_departure_delays_daily(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Per origin airport and day: flown departures, delays over the threshold, mean and largest delay."""
    f = filter_valid(flights).where(~F.col("cancelled_flag") & F.col("actual_departure_ts").isNotNull())
    return f.groupBy("origin_airport_code", "flight_date").agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(F.col("delay_minutes") > threshold).alias("delayed_15"),
        X.mean_half_up("delay_minutes").alias("avg_delay"), F.max("delay_minutes").alias("max_delay"))


def taxi_times_by_airport_monthly(flights: DataFrame) -> DataFrame:
    """Per airport and month: taxi-out of departures and taxi-in of arrivals, from one pass over the flights."""
    f = filter_valid(flights)
    month = X.month_start("flight_date")
    sides = F.explode(F.array(
        F.struct(F.col("origin_airport_code").alias("airport_code"), month.alias("month"),
                 F.col("taxi_out_minutes").alias("tout"), F.lit(None).cast("int").alias("tin")),
        F.struct(F.col("destination_airport_code").alias("airport_code"), month.alias("month"),
                 F.lit(None).cast("int").alias("tout"), F.col("taxi_in_minutes").alias("tin"))))
    s = f.select(sides.alias("s")).select("s.*").where(F.col("tout").isNotNull() | F.col("tin").isNotNull())
    return s.groupBy("airport_code", "month").agg(
        F.count("tout").alias("taxi_out_legs"), X.mean_half_up("tout").alias("avg_taxi_out"),
        F.count("tin").alias("taxi_in_legs"), X.mean_half_up("tin").alias("avg_taxi_in"))


def fleet_utilization_monthly(util: DataFrame) -> DataFrame:
    """Per operating airline and month, from the daily aircraft utilisation fact."""
    zero = F.lit(0).cast("decimal(10,2)")
    agg = util.groupBy("operator_airline_key", X.month_start(X.date_from_key("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("aircraft_days"), F.count_distinct("tail_number").alias("aircraft"),
        F.sum("flight_count").cast("bigint").alias("flights"),
        F.sum(F.coalesce("utilization_hours", zero)).cast("decimal(12,2)").alias("utilization_hours"),
        F.sum(F.coalesce("maintenance_hours", zero)).cast("decimal(12,2)").alias("maintenance_hours"))
    return agg.withColumn("avg_daily_utilization",
                          X.half_up_div(F.col("utilization_hours"), F.col("aircraft_days")))


def maintenance_by_station_monthly(maint: DataFrame) -> DataFrame:
    """Per station and month of the work-order start: orders, still-open orders, downtime, labour, parts, findings."""
    m = filter_valid(maint)
    zero = F.lit(0).cast("decimal(12,2)")
    return m.groupBy("station_code", X.month_start("maintenance_start_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("work_orders"), F.count_if(F.col("maintenance_end_ts").isNull()).alias("open_orders"),
        F.coalesce(F.sum("downtime_hours"), zero).cast("decimal(12,2)").alias("downtime_hours"),
        F.coalesce(F.sum("total_labor_hours"), zero).cast("decimal(12,2)").alias("labor_hours"),
        F.sum("parts_count").cast("bigint").alias("parts"),
        F.sum("discrepancy_count").cast("bigint").alias("discrepancies"))


def top_delayed_routes_monthly(flights: DataFrame, min_legs: int = 20, top: int = 10) -> DataFrame:
    """The ``top`` routes by mean departure delay per month among routes with at least ``min_legs`` flown legs.

    Ranking uses the exact mean (a high-scale decimal quotient), ties going to the smaller route id; the per-month
    ``row_number() <= top`` is planned with a partial per-group limit.
    """
    f = filter_valid(flights).where(~F.col("cancelled_flag") & F.col("delay_minutes").isNotNull())
    per = f.groupBy("route_id", X.month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("delay_minutes").alias("_sum")).where(F.col("legs") >= min_legs)
    exact = (F.col("_sum").cast("decimal(30,0)") / F.col("legs").cast("decimal(20,0)"))
    w = Window.partitionBy("month").orderBy(exact.desc(), F.col("route_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", F.col("rank").cast("int"), "route_id", "legs",
                         X.half_up_div(F.col("_sum"), F.col("legs")).alias("avg_delay"))


def event_volume_daily(events: DataFrame, dim_event_type: DataFrame) -> DataFrame:
    """Per event type and day: messages, events, bytes, and events already linked to a loaded flight."""
    types = dim_event_type.select("event_type_key", "event_type_code")
    e = events.join(types, "event_type_key", "left")
    return e.groupBy("event_type_code", "date_key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("event_count").cast("bigint").alias("events"),
        F.sum("message_size_bytes").cast("bigint").alias("bytes"),
        F.count_if(F.col("flight_key").isNotNull()).alias("linked"))


def message_bus_traffic(events: DataFrame) -> DataFrame:
    """Per producer and consumer system over the whole history: messages, bytes, mean size, messages with a flight."""
    e = filter_valid(events)
    return e.groupBy("producer_system", "consumer_system").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("message_size_bytes").cast("bigint").alias("bytes"),
        X.mean_half_up("message_size_bytes", 2, 12).alias("avg_bytes"),
        F.count("flight_id").alias("with_flight"))


def actuals_source_mix(flights: DataFrame) -> DataFrame:
    """Per carrier and month: which source supplied the actual departure of flown legs."""
    f = filter_valid(flights).where(~F.col("cancelled_flag"))
    src = F.col("actual_departure_source")
    return f.groupBy("carrier_code", X.month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(src == "OOOOI").alias("ooooi"),
        F.count_if(src == "FLIGHTAWARE").alias("flightaware"), F.count_if(src == "FR24").alias("fr24"),
        F.count_if(src.isNull()).alias("missing"))


def delay_notice_coverage(flights: DataFrame, dim_airline: DataFrame, events: DataFrame, dim_event_type: DataFrame,
                          notice_type: str = "DELAY_NOTE", threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Per airline and month: delayed flights, and how many got at least one delay notice on the event bus."""
    delayed = flights.where(F.col("delay_minutes") > threshold).select("flight_key", "airline_key", "date_key")
    delayed = delayed.join(dim_airline.select("airline_key", "airline_code"), "airline_key", "left")
    notice_keys = dim_event_type.where(F.col("event_type_code") == notice_type).select("event_type_key")
    noticed = (events.join(notice_keys, "event_type_key", "left_semi").where(F.col("flight_key").isNotNull())
               .select("flight_key").distinct().withColumn("_noticed", F.lit(True)))
    d = delayed.join(noticed, "flight_key", "left")
    agg = d.groupBy("airline_code", X.month_start(X.date_from_key("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("delayed_flights"), F.count_if(F.col("_noticed")).alias("noticed"))
    return agg.withColumn("coverage_pct", X.percent_half_up(F.col("noticed"), F.col("delayed_flights")))


def history_yearly_performance(history: DataFrame) -> DataFrame:
    """Per carrier and year of the archive: flights, cancellation rate, mean delay and mean load factor."""
    h = filter_valid(history)
    agg = h.groupBy("carrier_code", F.year("flight_date").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled_flag")).alias("cancelled"),
        X.mean_half_up("delay_minutes").alias("avg_delay"),
        X.mean_half_up("load_factor", 2, 5).alias("avg_load_factor"))
    return agg.select("carrier_code", "year", "flights", "cancelled",
                      X.percent_half_up(F.col("cancelled"), F.col("flights")).alias("cancel_rate"),
                      "avg_delay", "avg_load_factor")


def history_route_load_factor(history: DataFrame) -> DataFrame:
    """Per route and decade of the archive: flights, rated flights and mean load factor."""
    h = filter_valid(history)
    decade = (F.floor(F.year("flight_date") / 10) * 10).cast("int")
    return h.groupBy("route_id", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("flights"), F.count("load_factor").alias("rated"),
        X.mean_half_up("load_factor", 2, 5).alias("avg_load_factor"))


def active_subscriptions_by_product(subscriptions: DataFrame, on: dt.date = dt.date(1997, 6, 30)) -> DataFrame:
    """Per product and tier: subscriptions active on a date, and their distinct customers."""
    d = F.lit(on).cast("date")
    s = filter_valid(subscriptions).where((F.col("start_date") <= d)
                                          & (F.col("end_date").isNull() | (F.col("end_date") >= d)))
    return s.groupBy("product_code", "subscription_tier").agg(
        F.count(F.lit(1)).alias("active"), F.count_distinct("customer_id").alias("customers"))


def tail_day_rotation(flights: DataFrame) -> DataFrame:
    """Per aircraft and day, the flown legs in order (by actual departure) with the turnaround minutes since the
    previous leg's arrival (NULL for the first leg of the day); the input behind ground hours."""
    f = filter_valid(flights).where(F.col("tail_number").isNotNull() & F.col("actual_departure_ts").isNotNull()
                                    & F.col("actual_arrival_ts").isNotNull())
    w = Window.partitionBy("tail_number", "flight_date").orderBy("actual_departure_ts", "actual_arrival_ts",
                                                                "schedule_id")
    return f.select(
        "tail_number", "flight_date", F.row_number().over(w).cast("int").alias("leg_seq"), "schedule_id",
        "origin_airport_code", "destination_airport_code", "actual_departure_ts", "actual_arrival_ts",
        X.elapsed_minutes(F.lag("actual_arrival_ts").over(w), F.col("actual_departure_ts")).alias(
            "turnaround_minutes"))


def hub_carrier_daily_share(flights: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per day, the share of valid legs, delayed legs and airline milestone messages that belong to the hub carrier
    (the carrier with the most milestone messages overall; ties go to the smaller code)."""
    per_carrier = milestones.groupBy("carrier_code").agg(F.sum("message_count").alias("_m"))
    hub = per_carrier.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("_m").desc(), F.col("carrier_code").asc()))).where(F.col("_r") == 1) \
        .select(F.col("carrier_code").alias("hub_carrier"))
    f = filter_valid(flights).select("flight_date", "carrier_code", "delay_minutes")
    legs = f.groupBy("flight_date", "carrier_code").agg(
        F.count(F.lit(1)).alias("_legs"), F.count_if(F.col("delay_minutes") > DELAY_THRESHOLD).alias("_delayed"))
    msgs = milestones.groupBy("flight_date", "carrier_code").agg(F.sum("message_count").alias("_msgs"))
    day = legs.join(msgs, ["flight_date", "carrier_code"], "full_outer")
    day = day.join(hub, day["carrier_code"] == hub["hub_carrier"], "left")
    is_hub = F.col("hub_carrier").isNotNull()
    agg = day.groupBy("flight_date").agg(
        F.coalesce(F.sum("_legs"), F.lit(0)).cast("bigint").alias("legs"),
        F.coalesce(F.sum(F.when(is_hub, F.col("_legs"))), F.lit(0)).cast("bigint").alias("hub_legs"),
        F.coalesce(F.sum("_delayed"), F.lit(0)).cast("bigint").alias("delayed"),
        F.coalesce(F.sum(F.when(is_hub, F.col("_delayed"))), F.lit(0)).cast("bigint").alias("hub_delayed"),
        F.coalesce(F.sum("_msgs"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.sum(F.when(is_hub, F.col("_msgs"))), F.lit(0)).cast("bigint").alias("hub_messages"))
    return agg.where(F.col("flight_date").isNotNull()).select(
        "flight_date", "legs", "hub_legs", X.percent_half_up(F.col("hub_legs"), F.col("legs")).alias("hub_leg_pct"),
        "delayed", "hub_delayed", "messages", "hub_messages",
        X.percent_half_up(F.col("hub_messages"), F.col("messages")).alias("hub_message_pct"))


def route_block_time_drift(flights: DataFrame) -> DataFrame:
    """Per route and month: mean scheduled and actual block minutes, the padding between them, and how the padding moved
    since the route's latest earlier month. Sums are kept in seconds, so every figure is rounded once, from an exact
    fraction."""
    times = ["scheduled_departure_ts", "scheduled_arrival_ts", "actual_departure_ts", "actual_arrival_ts"]
    f = filter_valid(flights).where(~F.col("cancelled_flag")).dropna(subset=times)
    per = f.groupBy("route_id", X.month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum(X.elapsed_seconds(*times[:2])).alias("_planned"),
        F.sum(X.elapsed_seconds(*times[2:])).alias("_flown"))
    big = "decimal(20,0)"
    w = Window.partitionBy("route_id").orderBy("month")
    per = per.withColumn("_padding", (F.col("_planned") - F.col("_flown")).cast(big)).withColumns(
        {"_before": F.lag("_padding").over(w), "_legs_before": F.lag("legs").over(w).cast("decimal(10,0)")})
    legs = F.col("legs").cast("decimal(10,0)")
    moved = F.col("_padding") * F.col("_legs_before") - F.col("_before") * legs

    def minutes(seconds: str) -> Column:
        return X.half_up_div(seconds, F.col("legs") * 60, 2, 12)

    return per.select(
        "route_id", "month", "legs", minutes("_planned").alias("avg_scheduled_minutes"),
        minutes("_flown").alias("avg_actual_minutes"), minutes("_padding").alias("padding_minutes"),
        X.half_up_div(moved, legs * F.col("_legs_before") * 60, 2, 12).alias("drift_minutes"))


def unmapped_flown_routes(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Flown routes without a valid master row, with the traffic on them: the worklist for route master data.

    Legs are counted per route before the join, so it compares routes, not flights."""
    flown = flights.where(~F.col("cancelled_flag") & F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("legs"), F.count_distinct("carrier_code").alias("carriers"),
        F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date"))
    known = routes.groupBy("route_id").agg(F.max(F.coalesce("dq_valid_flag", F.lit(False))).alias("_valid"))
    return flown.join(known, "route_id", "left").where(~F.coalesce("_valid", F.lit(False))).select(
        "route_id", F.when(F.col("_valid").isNull(), "MISSING").otherwise("REJECTED").alias("reason"), "legs",
        "carriers", "first_date", "last_date")


def knock_on_delay_monthly(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Per carrier and month: how much of the departure delay came in with the aircraft, i.e. the late arrival of the leg
    it flew directly before, on the same day and into the same airport."""
    f = filter_valid(flights).where(~F.col("cancelled_flag")).dropna(
        subset=["tail_number", "actual_departure_ts", "delay_minutes"])
    w = Window.partitionBy("tail_number", "flight_date").orderBy("actual_departure_ts", "schedule_id")
    late = F.lag(X.elapsed_minutes("scheduled_arrival_ts", "actual_arrival_ts")).over(w)
    came_in = F.lag("destination_airport_code").over(w) == F.col("origin_airport_code")
    legs = f.withColumn("_inbound", F.when(came_in, F.greatest(late, F.lit(0))).otherwise(0))
    legs = legs.where(F.col("delay_minutes") > threshold).withColumn(
        "_inherited", F.least("delay_minutes", F.coalesce("_inbound", F.lit(0))))
    agg = legs.groupBy("carrier_code", X.month_start("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("delayed_legs"), F.count_if(F.col("_inherited") > 0).alias("knock_on_legs"),
        F.sum("delay_minutes").cast("bigint").alias("total_minutes"),
        F.sum("_inherited").cast("bigint").alias("inherited_minutes"))
    return agg.withColumn("inherited_pct", X.percent_half_up("inherited_minutes", "total_minutes"))


def fleet_reliability_monthly(flights: DataFrame, maint: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Per aircraft type and month: groundings, discrepancies and labour against legs and hours flown.

    Legs and work orders are summed per aircraft and day first, so the as-of join to the aircraft version sees one row
    for each. Aircraft without a version on the day form a group of their own (NULL type)."""
    hours, none = "decimal(16,2)", F.lit(0).cast("bigint")
    legs = filter_valid(flights).where(~F.col("cancelled_flag") & F.col("tail_number").isNotNull()).select(
        "tail_number", F.col("flight_date").alias("day"), F.lit(1).cast("bigint").alias("legs"),
        F.col("block_hours").cast(hours).alias("flown_hours"), none.alias("orders"), none.alias("aog_orders"),
        none.alias("discrepancies"), F.lit(0).cast(hours).alias("labor_hours"))
    orders = filter_valid(maint).select(
        "tail_number", F.to_date("maintenance_start_ts").alias("day"), none.alias("legs"),
        F.lit(0).cast(hours).alias("flown_hours"), F.lit(1).cast("bigint").alias("orders"),
        F.coalesce((X.norm_code("maintenance_type") == "AOG").cast("bigint"), none).alias("aog_orders"),
        F.col("discrepancy_count").cast("bigint").alias("discrepancies"),
        F.col("total_labor_hours").cast(hours).alias("labor_hours"))
    counts, sums = ("legs", "orders", "aog_orders", "discrepancies"), ("flown_hours", "labor_hours")

    def totals() -> list[Column]:
        return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint" if c in counts else hours).alias(c)
                for c in (*counts, *sums)]

    days = legs.unionByName(orders).groupBy("tail_number", "day").agg(*totals())
    typed = lookup_as_of(days, dim_aircraft, "tail_number", "day", "aircraft_key", extra={"aircraft_type": "aircraft_type"})
    agg = typed.groupBy("aircraft_type", X.month_start("day").alias("month")).agg(*totals())
    return agg.select(
        "aircraft_type", "month", "legs", "flown_hours", "orders", "aog_orders", "discrepancies", "labor_hours",
        X.half_up_div(F.col("aog_orders") * 1000, "legs", 2, 16).alias("aog_per_1000_legs"),
        X.half_up_div(F.col("labor_hours") * 100, F.col("flown_hours") * 100, 2, 16).alias("labor_per_flown_hour"))


def day_type_performance(history: DataFrame, holidays: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Per year and type of day (business day, weekend, public holiday): archived traffic, delays and load factor.

    The archive is summed per date before the holiday lookup, which then sees one row per date."""
    days = filter_valid(history).groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled_flag")).alias("cancelled"),
        F.count_if(F.col("delay_minutes") > threshold).alias("delayed"), F.sum("load_factor").alias("_load"),
        F.count("load_factor").alias("_rated"))
    off = holidays.select(F.col("holiday_date").alias("flight_date")).distinct().withColumn("_holiday", F.lit(True))
    day_type = F.when(F.col("_holiday"), "HOLIDAY").when(X.is_weekend("flight_date"), "WEEKEND").otherwise("BUSINESS")
    agg = days.join(off, "flight_date", "left").groupBy(
        F.year("flight_date").alias("year"), day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("flying_days"), *[F.sum(c).alias(c) for c in ("flights", "cancelled", "delayed")],
        F.sum("_load").alias("_load"), F.sum("_rated").alias("_rated"))
    return agg.select("year", "day_type", "flying_days", "flights",
                      X.half_up_div("flights", "flying_days", 2, 12).alias("flights_per_day"), "cancelled", "delayed",
                      X.half_up_div("_load", "_rated", 2, 5).alias("avg_load_factor"))


def route_delay_vs_archive(flights: DataFrame, history: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Per route and calendar month: today's share of delayed flights, and how it differs from the same month over all
    archive years before the current flights begin."""
    def timed(df: DataFrame) -> DataFrame:
        return filter_valid(df).where(~F.col("cancelled_flag") & F.col("delay_minutes").isNotNull())

    def shares(df: DataFrame, legs: str, delayed: str) -> DataFrame:
        return df.groupBy("route_id", F.month("flight_date").alias("month_of_year")).agg(
            F.count(F.lit(1)).alias(legs), F.count_if(F.col("delay_minutes") > threshold).alias(delayed))

    now = timed(flights)
    before = timed(history).where(F.col("flight_date") < now.agg(F.min("flight_date")).scalar())
    both = shares(now, "legs", "_late").join(
        shares(before, "archive_legs", "_archive_late"), ["route_id", "month_of_year"], "left")
    n, m = F.col("legs").cast("decimal(12,0)"), F.col("archive_legs").cast("decimal(12,0)")
    change = X.percent_half_up(F.col("_late") * m - F.col("_archive_late") * n, n * m)
    return both.select(
        "route_id", "month_of_year", "legs", X.percent_half_up("_late", "legs").alias("delayed_pct"),
        F.coalesce("archive_legs", F.lit(0)).cast("bigint").alias("archive_legs"),
        X.percent_half_up("_archive_late", "archive_legs").alias("archive_delayed_pct"), change.alias("change_points"))


def subscription_movement_monthly(subscriptions: DataFrame) -> DataFrame:
    """Per tier and month: subscriptions started, ended and active at the month's end, with churn, for every month from
    the first start to the last movement.

    Movements are summed per month first; the active number is their running total per tier."""
    s = filter_valid(subscriptions).where(F.col("start_date").isNotNull()).select(
        "subscription_tier", X.month_start("start_date").alias("first"), X.month_start("end_date").alias("last"))
    months = F.sequence(s.agg(F.min("first")).scalar(), s.agg(F.max(F.greatest("first", "last"))).scalar(),
                        F.expr("interval 1 month"))
    none, one = F.lit(0).alias("started"), F.lit(1)
    moves = (
        s.select("subscription_tier", F.col("first").alias("month"), one.alias("started"), F.lit(0).alias("ended"))
        .unionByName(s.where("last is not null").select(
            "subscription_tier", F.col("last").alias("month"), none, one.alias("ended")))
        .unionByName(s.select("subscription_tier").distinct().select(
            "subscription_tier", F.explode(months).alias("month"), none, F.lit(0).alias("ended")))
    )
    per = moves.groupBy("subscription_tier", "month").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    w = Window.partitionBy("subscription_tier").orderBy("month")
    per = per.withColumn("active_at_end", F.sum(F.col("started") - F.col("ended")).over(w))
    return per.withColumn("churn_pct", X.percent_half_up("ended", F.col("active_at_end") + F.col("ended")))
