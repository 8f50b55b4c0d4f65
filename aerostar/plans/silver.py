"""Silver loads: raw feeds standardised into one cleaned, typed and quality-flagged row per natural key.

Each ``slv_*`` function takes a :class:`~aerostar.sources.feeds.Feeds` (and the Silver tables it depends on) and
returns a DataFrame in the table's contract (declared columns plus the audit tail). Invalid rows are kept and
flagged; rows that cannot be keyed at all (a payload that is not JSON, an archive date that does not parse) go to a
quarantine DataFrame instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.contracts import SILVER
from aerostar.functions import expressions as X
from aerostar.operators.conform import cast_to_contract, flag_rejects, out_of_range, validate_references
from aerostar.operators.consolidate import (coalesce_with_source, consolidate_feeds, join_header_details,
                                            pivot_milestones, resolve_code, rollup_details, sorted_sources,
                                            top_contributor)
from aerostar.operators.merge import latest_by_max, latest_per_key
from aerostar.sources.feeds import Feeds

# Carrier type codes of the airline master and the standard value each maps to.
CARRIER_TYPES = {
    "PAX": "PASSENGER", "PASSENGER": "PASSENGER", "P": "PASSENGER",
    "CGO": "CARGO", "CARGO": "CARGO", "C": "CARGO",
    "CHT": "CHARTER", "CHARTER": "CHARTER", "H": "CHARTER",
}
# Route flag for domestic or international service.
DOM_INTL = {"D": "DOMESTIC", "I": "INTERNATIONAL"}
# Airline gate and wheels milestones, and the column each becomes.
MILESTONES = {"OUT": "out_ts", "OFF": "off_ts", "ON": "on_ts", "IN": "in_ts"}
# Tracking providers, in order of precedence after the airline's own messages.
PROVIDERS = ("FLIGHTAWARE", "FR24")
OOOOI = "OOOOI"

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("flight", T.StructType([
        T.StructField("carrier", T.StringType()), T.StructField("number", T.StringType()),
        T.StructField("date", T.StringType())])),
    T.StructField("type", T.StringType()), T.StructField("ts", T.StringType()),
    T.StructField("producer", T.StringType()), T.StructField("consumer", T.StringType()),
    T.StructField("bytes", T.LongType()), T.StructField("count", T.LongType()), T.StructField("note", T.StringType()),
])


def _too_long(col: str, n: int):
    return F.char_length(F.col(col)) > n


# -- masters ---------------------------------------------------------------------------------------------------------
def slv_airline(feeds: Feeds, run_ts) -> DataFrame:
    """One airline per code (IATA first, else ICAO): the latest extract, mapped carrier type and active flag."""
    raw = feeds("airline_master")
    df = raw.select(
        X.preferred_code("iata_code", "icao_code").alias("airline_code"),
        X.norm_code("iata_code").alias("iata_code"), X.norm_code("icao_code").alias("icao_code"),
        "airline_name", "country", "alliance", X.norm_code("carrier_type_code").alias("_ctype"),
        X.norm_code("operating_status").alias("_status"), "source_system", "extracted_at")
    df = latest_per_key(df, ["airline_code"], [F.desc_nulls_last("extracted_at"), F.desc_nulls_last("airline_name")])
    df = df.withColumns({
        "carrier_type": X.map_domain("_ctype", CARRIER_TYPES),
        "active_flag": F.col("_status").isNull() | (F.col("_status") == "ACTIVE"),
    })
    df = flag_rejects(df, [
        (_too_long("airline_name", 200), "airline_name longer than 200"),
        (F.col("_ctype").isNotNull() & F.col("carrier_type").isNull(), "unmapped carrier_type_code"),
    ])
    return cast_to_contract(df, SILVER["slv_airline"], run_ts)


def slv_airport(feeds: Feeds, run_ts) -> DataFrame:
    """One airport per code (IATA first, else ICAO) with typed, range-checked coordinates."""
    raw = feeds("airport_master")
    df = raw.select(
        X.preferred_code("iata_code", "icao_code").alias("airport_code"),
        X.norm_code("iata_code").alias("iata_code"), X.norm_code("icao_code").alias("icao_code"),
        "airport_name", "city", "country", "region",
        F.nullif(F.trim("lat"), F.lit("")).alias("_lat"), F.nullif(F.trim("lon"), F.lit("")).alias("_lon"),
        "timezone", "source_system")
    df = latest_per_key(df, ["airport_code"], [F.asc_nulls_last("icao_code"), F.asc_nulls_last("airport_name")])
    df = df.withColumns({"latitude": X.parse_decimal("_lat", 9, 6), "longitude": X.parse_decimal("_lon", 9, 6)})
    df = flag_rejects(df, [
        (X.unparsable("_lat", "latitude"), "unparsable latitude"),
        (X.unparsable("_lon", "longitude"), "unparsable longitude"),
        (out_of_range(F.col("latitude"), -90, 90), "latitude out of range"),
        (out_of_range(F.col("longitude"), -180, 180), "longitude out of range"),
    ])
    return cast_to_contract(df, SILVER["slv_airport"], run_ts)


def slv_route(feeds: Feeds, airports: DataFrame, run_ts) -> DataFrame:
    """One route per origin-destination pair; both airports must be known airport codes."""
    raw = feeds("route_master")
    df = raw.select(
        X.norm_code("origin").alias("origin_airport_code"), X.norm_code("destination").alias("destination_airport_code"),
        F.nullif(F.trim("distance_miles"), F.lit("")).alias("_dist"), "region", "route_type",
        X.norm_code("dom_intl_flag").alias("_dom"), "source_system")
    df = df.withColumn("route_id", X.composite_id("origin_airport_code", "destination_airport_code"))
    df = latest_per_key(df, ["route_id"], [F.asc_nulls_last("_dist")])
    df = df.withColumns({"route_distance_miles": X.parse_decimal("_dist", 10, 2),
                         "domestic_international": X.map_domain("_dom", DOM_INTL)})
    df = validate_references(df, "origin_airport_code", airports, "airport_code", "_origin_ok",
                             parent_unique=True)
    df = validate_references(df, "destination_airport_code", airports, "airport_code", "_dest_ok",
                             parent_unique=True)
    df = flag_rejects(df, [
        (~F.col("_origin_ok"), "unknown origin airport"),
        (~F.col("_dest_ok"), "unknown destination airport"),
        (X.unparsable("_dist", "route_distance_miles"), "unparsable distance"),
        (F.col("route_distance_miles") < 0, "negative distance"),
    ])
    return cast_to_contract(df, SILVER["slv_route"], run_ts)


def slv_event_type(feeds: Feeds, run_ts) -> DataFrame:
    """One event type per code: the latest reference row."""
    raw = feeds("event_type_ref")
    df = raw.select(X.norm_code("event_type_code").alias("event_type_code"), "event_type_name", "event_category",
                    "description", X.norm_code("active").alias("_active"), "updated_at")
    df = latest_per_key(df, ["event_type_code"],
                        [F.desc_nulls_last("updated_at"), F.desc_nulls_last("event_type_name")])
    df = df.withColumn("active_flag", F.col("_active").isNull() | (F.col("_active") == "Y"))
    df = flag_rejects(df, [
        (_too_long("event_type_name", 200), "event_type_name longer than 200"),
        (_too_long("description", 1000), "description longer than 1000"),
    ])
    return cast_to_contract(df, SILVER["slv_event_type"], run_ts)


def latest_snapshot(registry: DataFrame) -> DataFrame:
    """Registry rows of the newest extract (an equi-join with the one-row maximum, not a cross join)."""
    newest = registry.agg(F.max("snapshot_date").alias("snapshot_date"))
    return registry.join(newest, "snapshot_date")


def slv_aircraft(feeds: Feeds, airlines: DataFrame, run_ts, snapshot_date=None, every_extract: bool = False) -> DataFrame:
    """One aircraft per normalised tail from one registry extract (the newest by default), or from each extract."""
    reg = feeds("aircraft_registry")
    if not every_extract:
        reg = latest_snapshot(reg) if snapshot_date is None else reg.where(
            F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    df = reg.select(X.normalize_identifier("tail_number").alias("tail_number"), "aircraft_type", "manufacturer",
                    "serial_number", F.nullif(F.trim("delivery_dt"), F.lit("")).alias("_deliv"),
                    F.nullif(F.trim("retirement_dt"), F.lit("")).alias("_retire"),
                    X.norm_code("operator_code").alias("_operator"), "registry_country", "snapshot_date")
    df = latest_per_key(df, ["snapshot_date", "tail_number"], [F.asc_nulls_last("serial_number")])
    df = df.withColumns({"delivery_date": X.parse_date("_deliv", X.ISO_DATE, X.US_DATE),
                         "retirement_date": X.parse_date("_retire", X.ISO_DATE, X.US_DATE)})
    df = resolve_code(df, "_operator", airlines, "airline_code", ["airline_code", "iata_code", "icao_code"],
                      "operator_airline_code")
    df = flag_rejects(df, [
        (X.unparsable("_deliv", "delivery_date"), "unparsable delivery date"),
        (X.unparsable("_retire", "retirement_date"), "unparsable retirement date"),
        (F.col("_operator").isNotNull() & F.col("operator_airline_code").isNull(), "unknown operator"),
    ])
    return cast_to_contract(df, SILVER["slv_aircraft"], run_ts)


def slv_customer(feeds: Feeds, run_ts) -> DataFrame:
    """Customer accounts (one per account id, unique in the source) renamed to the cleaned customer table."""
    cust = feeds("customer")
    nation = feeds("nation").groupBy("n_nationkey").agg(F.min("n_name").alias("n_name"))
    df = cust.join(nation, cust["c_nationkey"] == nation["n_nationkey"], "left").select(
        F.col("c_custkey").cast("string").alias("customer_id"), F.col("c_name").alias("customer_name"),
        F.lit(None).cast("string").alias("customer_type"), F.col("n_name").alias("country"),
        F.col("c_mktsegment").alias("segment"), F.lit(True).alias("active_flag"), F.lit("CRM").alias("source_system"))
    df = flag_rejects(df, [(F.col("customer_name").isNull(), "missing customer_name"),
                           (_too_long("customer_name", 200), "customer_name longer than 200")])
    return cast_to_contract(df, SILVER["slv_customer"], run_ts)


def slv_data_product(feeds: Feeds, run_ts) -> DataFrame:
    """Catalogue parts (one per part key, unique in the source) as data products; names may repeat."""
    df = feeds("part").select(
        F.col("p_partkey").cast("string").alias("product_code"), F.col("p_name").alias("product_name"),
        F.col("p_type").alias("domain"), F.col("p_brand").alias("delivery_type"),
        F.lit(None).cast("string").alias("description"), F.lit(True).alias("active_flag"),
        F.lit("CATALOG").alias("source_system"))
    df = flag_rejects(df, [(F.col("product_name").isNull(), "missing product_name")])
    return cast_to_contract(df, SILVER["slv_data_product"], run_ts)


def slv_subscription(feeds: Feeds, run_ts) -> DataFrame:
    """First order lines as subscriptions of a customer to a product, with checked references."""
    li = feeds("lineitem").where(F.col("l_linenumber") == 1)
    orders = feeds("orders")
    df = li.join(orders, li["l_orderkey"] == orders["o_orderkey"]).select(
        F.concat_ws("|", F.col("l_orderkey").cast("string"), F.col("l_partkey").cast("string"),
                    F.col("l_suppkey").cast("string"), F.col("l_linenumber").cast("string"),
                    F.date_format("l_shipdate", "yyyy-MM-dd HH:mm:ss")).alias("subscription_id"),
        F.col("o_custkey").cast("string").alias("customer_id"), F.col("l_partkey").cast("string").alias("product_code"),
        F.to_date("o_orderdate").alias("start_date"), F.to_date("l_shipdate").alias("end_date"),
        F.col("o_orderpriority").alias("subscription_tier"), F.col("o_orderstatus").alias("subscription_status"),
        F.lit("ORDERS").alias("source_system"))
    df = latest_by_max(df, ["subscription_id"], [])
    df = validate_references(df, "customer_id", feeds("customer").select(F.col("c_custkey").cast("string").alias("k")),
                             "k", "_cust_ok")
    df = validate_references(df, "product_code", feeds("part").select(F.col("p_partkey").cast("string").alias("k")),
                             "k", "_prod_ok")
    df = flag_rejects(df, [(~F.col("_cust_ok"), "unknown customer"), (~F.col("_prod_ok"), "unknown product"),
                           (F.col("end_date") < F.col("start_date"), "ends before it starts")])
    return cast_to_contract(df, SILVER["slv_subscription"], run_ts)


# -- flights ---------------------------------------------------------------------------------------------------------
#: Later versions of a scheduled leg are larger on these columns.
SCHEDULE_VERSION_ORDER = ["received_at", "scheduled_departure", "scheduled_arrival", "cancelled", "diverted", "tail_number"]


def latest_schedule_legs(feeds: Feeds) -> DataFrame:
    """The newest version of each schedule id with typed times and flags; ``versions`` counts every input row."""
    raw = feeds("flight_schedule")
    best = latest_by_max(raw, ["schedule_id"], SCHEDULE_VERSION_ORDER, count_as="versions")
    dep = X.parse_timestamp("scheduled_departure", X.ISO_UTC, X.SPACE_MINUTES)
    return best.select(
        "schedule_id", X.norm_code("carrier_code").alias("carrier_code"),
        X.strip_leading_zeros("flight_number").alias("flight_number"),
        X.normalize_identifier("tail_number").alias("tail_number"),
        X.norm_code("origin").alias("origin"), X.norm_code("destination").alias("destination"),
        dep.alias("scheduled_departure_ts"),
        X.parse_timestamp("scheduled_arrival", X.ISO_UTC, X.SPACE_MINUTES).alias("scheduled_arrival_ts"),
        F.to_date(dep).alias("flight_date"),
        X.text_flag("cancelled", ("Y", "TRUE")).alias("cancelled_flag"),
        X.text_flag("diverted", ("Y", "TRUE")).alias("diverted_flag"),
        "received_at", F.col("versions").cast("bigint").alias("versions"))


def schedule_change_history(feeds: Feeds) -> DataFrame:
    """Every version of every scheduled leg: when it held, and whether it retimed, cancelled, reinstated or re-equipped
    the leg. Exact repeats count once; the last version is the one :func:`latest_schedule_legs` keeps."""
    raw = feeds("flight_schedule").distinct()
    others = [c for c in raw.columns if c not in ("schedule_id", *SCHEDULE_VERSION_ORDER)]
    w = Window.partitionBy("schedule_id").orderBy(*[F.col(c).asc_nulls_first() for c in SCHEDULE_VERSION_ORDER + others])
    v = raw.withColumns({
        "_dep": X.parse_timestamp("scheduled_departure", X.ISO_UTC, X.SPACE_MINUTES),
        "_off": X.text_flag("cancelled", ("Y", "TRUE")), "_tail": X.normalize_identifier("tail_number")})
    v = v.withColumns({"version_no": F.row_number().over(w), "valid_to": F.lead("received_at").over(w),
                       "is_current": F.lead("schedule_id").over(w).isNull(),
                       **{f"{c}_before": F.lag(c).over(w) for c in ("_dep", "_off", "_tail")}})
    turned = F.when(F.col("_off") & ~F.col("_off_before"), "CANCELLED").when(
        ~F.col("_off") & F.col("_off_before"), "REINSTATED")
    return v.select(
        "schedule_id", "version_no", F.col("received_at").alias("valid_from"), "valid_to", "is_current",
        X.elapsed_minutes("_dep_before", "_dep").cast("bigint").alias("retimed_minutes"), turned.alias("status_change"),
        ((F.col("version_no") > 1) & ~F.col("_tail").eqNullSafe(F.col("_tail_before"))).alias("tail_changed"))


LEG_KEYS = ["carrier_code", "flight_number", "flight_date"]


def ooooi_milestones(feeds: Feeds) -> DataFrame:
    """One row per leg with the earliest OUT, OFF, ON and IN times and the number of distinct messages."""
    return milestones_of(feeds("ooooi_feed"))


def milestones_of(raw: DataFrame) -> DataFrame:
    """The same for some rows of the airline message feed."""
    df = raw.select(X.norm_code("carrier_code").alias("carrier_code"),
                    X.strip_leading_zeros("flight_number").alias("flight_number"),
                    X.parse_date("flight_date", X.ISO_DATE).alias("flight_date"), "milestone",
                    X.parse_timestamp("event_ts", X.ISO_UTC).alias("event_ts"), "message_id")
    return pivot_milestones(df, LEG_KEYS, "milestone", "event_ts", MILESTONES, "message_id")


def resolve_tracker_flights(feeds: Feeds, airlines: DataFrame, legs: DataFrame) -> DataFrame:
    """Tie each distinct tracker report to a carrier and flight number: by callsign, else by a unique tail-day leg."""
    raw = feeds("tracking_feed").distinct()
    icao = (airlines.where(F.col("icao_code").isNotNull()).groupBy("icao_code")
            .agg(F.count_distinct("airline_code").alias("_n"), F.min("airline_code").alias("_cs_carrier"))
            .where(F.col("_n") == 1).drop("_n"))
    cs = X.norm_code("callsign")
    df = raw.select("*", cs.alias("_cs"), X.normalize_identifier("tail_number").alias("_tail"),
                    X.parse_date("flight_date", X.ISO_DATE).alias("_date"))
    df = df.join(icao, F.substring(df["_cs"], 1, 3) == icao["icao_code"], "left").drop("icao_code")
    unique_legs = (legs.where(F.col("tail_number").isNotNull() & F.col("flight_date").isNotNull())
                   .groupBy(F.col("tail_number").alias("_lt"), F.col("flight_date").alias("_ld"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("carrier_code").alias("_tail_carrier"),
                        F.min("flight_number").alias("_tail_number_leg"))
                   .where(F.col("_n") == 1).drop("_n"))
    df = df.join(unique_legs, (df["_tail"] == unique_legs["_lt"]) & (df["_date"] == unique_legs["_ld"]), "left")
    by_cs = F.col("_cs_carrier").isNotNull()
    by_tail = ~by_cs & F.col("_tail_carrier").isNotNull()
    return df.select(
        "provider",
        F.when(by_cs, F.col("_cs_carrier")).when(by_tail, F.col("_tail_carrier")).alias("carrier_code"),
        F.when(by_cs, X.strip_leading_zeros(F.substr(F.col("_cs"), F.lit(4))))
        .when(by_tail, F.col("_tail_number_leg")).alias("flight_number"),
        F.col("_date").alias("flight_date"), F.col("_tail").alias("tail_number"),
        X.parse_timestamp("departure", X.SPACE_SECONDS).alias("departure_ts"),
        X.parse_timestamp("arrival", X.SPACE_SECONDS).alias("arrival_ts"),
        X.parse_int("taxi_out").alias("taxi_out"), X.parse_int("taxi_in").alias("taxi_in"),
        F.when(by_cs, F.lit("CALLSIGN")).when(by_tail, F.lit("TAIL")).otherwise(F.lit("NONE")).alias("resolved_by"),
    )


def tracker_per_leg(trackers: DataFrame) -> DataFrame:
    """Per leg and provider, the report with the earliest departure (NULL departures last), side by side."""
    p = X.norm_code("provider")
    rep = F.struct(F.col("departure_ts").isNull().alias("no_dep"), F.col("departure_ts").alias("dep"),
                   F.col("arrival_ts").alias("arr"), F.col("taxi_out").alias("taxi_out"),
                   F.col("taxi_in").alias("taxi_in"), F.col("tail_number").alias("tail"))
    resolved = trackers.where(F.col("carrier_code").isNotNull() & F.col("flight_number").isNotNull()
                              & F.col("flight_date").isNotNull())
    return resolved.groupBy(*LEG_KEYS).agg(
        *[F.min(F.when(p == F.lit(name), rep)).alias(f"_trk_{name.lower()}") for name in PROVIDERS])


def slv_flight_operations(feeds: Feeds, airlines: DataFrame, airports: DataFrame, routes: DataFrame,
                          run_ts) -> DataFrame:
    """One cleaned leg per schedule id: schedule, airline milestones and two trackers merged by precedence."""
    legs = latest_schedule_legs(feeds)
    milestones = ooooi_milestones(feeds)
    trackers = tracker_per_leg(resolve_tracker_flights(feeds, airlines, legs))
    df = consolidate_feeds(legs, [milestones, trackers], LEG_KEYS)
    fa, fr = F.col("_trk_flightaware"), F.col("_trk_fr24")
    flown = ~F.col("cancelled_flag")
    dep, dep_src = coalesce_with_source([(F.col("out_ts"), OOOOI), (fa["dep"], PROVIDERS[0]), (fr["dep"], PROVIDERS[1])])
    arr, arr_src = coalesce_with_source([(F.col("in_ts"), OOOOI), (fa["arr"], PROVIDERS[0]), (fr["arr"], PROVIDERS[1])])
    df = df.withColumns({
        "actual_departure_ts": F.when(flown, dep), "actual_departure_source": F.when(flown, dep_src),
        "actual_arrival_ts": F.when(flown, arr), "actual_arrival_source": F.when(flown, arr_src),
    })
    taxi_out = F.coalesce(X.elapsed_minutes("out_ts", "off_ts"), fa["taxi_out"], fr["taxi_out"])
    taxi_in = F.coalesce(X.elapsed_minutes("on_ts", "in_ts"), fa["taxi_in"], fr["taxi_in"])
    df = df.withColumns({
        "flight_id": X.flight_hash("carrier_code", "flight_number", "flight_date"),
        "origin_airport_code": F.col("origin"), "destination_airport_code": F.col("destination"),
        "route_id": X.composite_id("origin", "destination"),
        "delay_minutes": X.elapsed_minutes("scheduled_departure_ts", "actual_departure_ts"),
        "taxi_out_minutes": F.when(flown, taxi_out), "taxi_in_minutes": F.when(flown, taxi_in),
        "block_hours": X.hours_between("actual_departure_ts", "actual_arrival_ts", 6),
        "updated_ts": F.col("received_at"),
        "source_system": sorted_sources(F.lit("SCHEDULE"), F.col("actual_departure_source"), F.col("actual_arrival_source")),
    })
    distances = routes.select(F.col("route_id").alias("_rid"), F.col("route_distance_miles").alias("flight_distance_miles"))
    df = df.join(distances, df["route_id"] == distances["_rid"], "left").drop("_rid")
    df = validate_references(df, "carrier_code", airlines, "airline_code", "_carrier_ok", parent_unique=True)
    df = validate_references(df, "origin_airport_code", airports, "airport_code", "_origin_ok",
                             parent_unique=True)
    df = validate_references(df, "destination_airport_code", airports, "airport_code", "_dest_ok",
                             parent_unique=True)
    df = flag_rejects(df, [
        (~F.col("_carrier_ok"), "unknown carrier"),
        (~F.col("_origin_ok"), "unknown origin airport"),
        (~F.col("_dest_ok"), "unknown destination airport"),
        (F.col("scheduled_departure_ts").isNull(), "unparsable scheduled departure"),
    ])
    return cast_to_contract(df, SILVER["slv_flight_operations"], run_ts)


# -- events, maintenance, history ----------------------------------------------------------------------------------
def slv_flight_events(feeds: Feeds, event_types: DataFrame, run_ts) -> tuple[DataFrame, DataFrame]:
    """One typed event per message id (first delivery wins); payloads that are not JSON objects are quarantined."""
    raw = feeds("flight_messages")
    return events_from_messages(raw, event_types, run_ts)


def events_from_messages(raw: DataFrame, event_types: DataFrame, run_ts) -> tuple[DataFrame, DataFrame]:
    """Parse bus messages (``message_id``, ``published_at``, ``payload``) into typed events and a quarantine.

    The first delivery of a message counts, even if it is broken: a later one never takes its place."""
    first = latest_per_key(raw, ["message_id"], [F.asc_nulls_last("published_at")])
    ok = X.is_json_object("payload")
    quarantine, good = first.where(~ok), first.where(ok)
    p = X.parse_payload("payload", PAYLOAD_SCHEMA)
    df = good.select("message_id", "published_at", p.alias("p"))
    flight = F.col("p.flight")
    ts = X.parse_timestamp(F.col("p.ts"), X.ISO_UTC)
    df = df.select(
        F.col("message_id").alias("event_id"),
        F.when(flight.isNotNull(), X.hash_id(X.norm_code(F.col("p.flight.carrier")),
                                             X.strip_leading_zeros(F.col("p.flight.number")),
                                             F.trim(F.col("p.flight.date")))).alias("flight_id"),
        X.norm_code(F.col("p.type")).alias("event_type_code"),
        F.coalesce(ts, F.col("published_at")).alias("event_timestamp"),
        F.col("p.producer").alias("producer_system"), F.col("p.consumer").alias("consumer_system"),
        F.col("p.bytes").try_cast("int").alias("message_size_bytes"),
        F.coalesce(F.col("p.count").try_cast("int"), F.lit(1)).alias("event_count"),
        F.lit("EVENT_BUS").alias("source_system"), ts.isNull().alias("_bad_ts"), "published_at")
    df = validate_references(df, "event_type_code", event_types, "event_type_code", "_type_ok", parent_unique=True)
    df = flag_rejects(df, [(~F.col("_type_ok"), "unknown event type"),
                           (F.col("_bad_ts"), "unparsable event ts")])
    return cast_to_contract(df, SILVER["slv_flight_events"], run_ts), quarantine


def slv_aircraft_maintenance(feeds: Feeds, run_ts) -> DataFrame:
    """One row per work order: the latest header and its labour, part and discrepancy lines, rolled up first."""
    header = latest_per_key(feeds("mro_work_orders"), ["work_order_id"], [F.desc_nulls_last("received_at")])
    lines = feeds("mro_lines").dropDuplicates(["line_id"])
    kind = X.norm_code("line_type")
    lines = lines.withColumns({"_kind": kind, "_hours": X.parse_decimal("labor_hours", 10, 2)})
    rollup = rollup_details(lines, "work_order_id", {
        "total_labor_hours": F.sum(F.when(F.col("_kind") == "LABOR", F.col("_hours"))),
        "parts_count": F.count_if(F.col("_kind") == "PART"),
        "discrepancy_count": F.count_if(F.col("_kind") == "DISCREPANCY")})
    tech = top_contributor(lines.where(F.col("_kind") == "LABOR"), "work_order_id", "technician_id", "_hours",
                           "primary_technician_id")
    start = X.parse_timestamp("open_ts", X.SPACE_SECONDS)
    end = X.parse_timestamp("close_ts", X.SPACE_SECONDS)
    df = header.select(
        F.col("work_order_id").alias("maintenance_id"), "work_order_id",
        X.normalize_identifier("tail_number").alias("tail_number"), F.col("wo_type_cd").alias("maintenance_type"),
        start.alias("maintenance_start_ts"), end.alias("maintenance_end_ts"),
        X.norm_code("station_code").alias("station_code"), F.lit("MRO").alias("source_system"))
    df = join_header_details(df, [rollup, tech], "work_order_id")
    df = df.withColumns({
        "downtime_hours": X.hours_between("maintenance_start_ts", "maintenance_end_ts"),
        "parts_count": F.coalesce(F.col("parts_count"), F.lit(0)),
        "discrepancy_count": F.coalesce(F.col("discrepancy_count"), F.lit(0)),
    })
    df = flag_rejects(df, [
        (F.col("maintenance_start_ts").isNull(), "unparsable start"),
        (F.col("maintenance_end_ts") < F.col("maintenance_start_ts"), "ends before it starts"),
    ])
    return cast_to_contract(df, SILVER["slv_aircraft_maintenance"], run_ts)


def slv_flight_history(feeds: Feeds, run_ts) -> tuple[DataFrame, DataFrame]:
    """One archive row per legacy id with parsed date, derived route and typed measures; bad dates quarantined."""
    raw = feeds("flight_history_archive")
    parsed = X.parse_date("flight_date", X.ISO_DATE, X.US_DATE)
    quarantine = raw.where(parsed.isNull())
    best = latest_per_key(raw, ["legacy_flight_id"], [F.desc_nulls_last("flight_date")])
    df = best.select(
        F.col("legacy_flight_id").alias("history_id"), X.norm_code("carrier_code").alias("carrier_code"),
        X.norm_code("origin").alias("origin_airport_code"), X.norm_code("destination").alias("destination_airport_code"),
        parsed.alias("flight_date"), X.parse_int("delay_minutes").alias("delay_minutes"),
        X.text_flag("cancelled", ("Y", "1"), ("N", "0")).alias("cancelled_flag"),
        X.parse_decimal("load_factor", 5, 2).alias("load_factor"), "data_source").where(F.col("flight_date").isNotNull())
    df = df.withColumns({"route_id": X.composite_id("origin_airport_code", "destination_airport_code"),
                         "year": F.year("flight_date")})
    df = flag_rejects(df, [(out_of_range(F.col("load_factor"), 0, 100), "load factor out of range"),
                           (F.col("cancelled_flag").isNull(), "unknown cancelled flag")])
    df = df.withColumn("cancelled_flag", F.coalesce("cancelled_flag", F.lit(False)))
    return cast_to_contract(df, SILVER["slv_flight_history"], run_ts), quarantine
