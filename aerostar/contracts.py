"""Table contracts: declared columns with types, maximum string lengths, NOT NULL rules and defaults.

Spark Parquet tables do not enforce ``NOT NULL``, ``varchar(n)`` or primary keys, so each contract keeps them as data
and the checks in :mod:`aerostar.operators.checks` count the values that break them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NOW = object()  # default marker: the run timestamp


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str  # Spark SQL type name, e.g. "string", "decimal(10,2)", "timestamp_ntz"
    length: int | None = None
    not_null: bool = False
    default: object = None

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.dtype) if self.dtype.startswith("decimal") else _SIMPLE[self.dtype]


_SIMPLE = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "smallint": T.ShortType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    extra: tuple[Col, ...] = field(default=())  # columns we append to the declared ones (natural keys, lineage)

    @property
    def all_columns(self) -> tuple[Col, ...]:
        return self.columns + self.extra

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.all_columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.all_columns])


def s(name, n=None, nn=False, default=None):
    return Col(name, "string", n, nn, default)


def c(name, dtype, nn=False, default=None):
    return Col(name, dtype, None, nn, default)


def _silver_tail(with_source=True):
    cols = [s("source_system", 100)] if with_source else []
    return cols + [
        c("dq_valid_flag", "boolean", True, True), s("dq_reject_reason", 500),
        c("created_ts", "timestamp_ntz", True, NOW), c("updated_ts", "timestamp_ntz", True, NOW),
    ]


def _gold_tail():
    return [s("source_system", 100), c("dw_created_ts", "timestamp_ntz", True, NOW),
            c("dw_updated_ts", "timestamp_ntz", True, NOW)]


SILVER: dict[str, Contract] = {}
GOLD: dict[str, Contract] = {}


def _add(reg, name, cols, key, extra=()):
    reg[name] = Contract(name, tuple(cols), tuple(key), tuple(extra))


_add(SILVER, "slv_airline", [
    s("airline_code", 10, True), s("iata_code", 3), s("icao_code", 4), s("airline_name", 200, True),
    s("country", 100), s("alliance", 100), s("carrier_type", 50), c("active_flag", "boolean", True, True),
    *_silver_tail()], ["airline_code"])
_add(SILVER, "slv_aircraft", [
    s("tail_number", 20, True), s("aircraft_type", 100), s("manufacturer", 100), s("serial_number", 50),
    c("delivery_date", "date"), c("retirement_date", "date"), s("operator_airline_code", 10),
    s("registry_country", 100), *_silver_tail()], ["tail_number"], [c("snapshot_date", "date")])
_add(SILVER, "slv_event_type", [
    s("event_type_code", 20, True), s("event_type_name", 200, True), s("event_category", 100),
    s("description", 1000), c("active_flag", "boolean", True, True), *_silver_tail()], ["event_type_code"])
_add(SILVER, "slv_airport", [
    s("airport_code", 10, True), s("iata_code", 3), s("icao_code", 4), s("airport_name", 200), s("city", 100),
    s("country", 100), s("region", 100), c("latitude", "decimal(9,6)"), c("longitude", "decimal(9,6)"),
    s("timezone", 50), *_silver_tail()], ["airport_code"])
_add(SILVER, "slv_route", [
    s("route_id", 30, True), s("origin_airport_code", 10, True), s("destination_airport_code", 10, True),
    c("route_distance_miles", "decimal(10,2)"), s("region", 100), s("route_type", 50),
    s("domestic_international", 20), *_silver_tail()], ["route_id"])
_add(SILVER, "slv_customer", [
    s("customer_id", 50, True), s("customer_name", 200, True), s("customer_type", 50), s("country", 100),
    s("segment", 100), c("active_flag", "boolean", True, True), *_silver_tail()], ["customer_id"])
_add(SILVER, "slv_data_product", [
    s("product_code", 50, True), s("product_name", 200, True), s("domain", 100), s("delivery_type", 50),
    s("description", 1000), c("active_flag", "boolean", True, True), *_silver_tail()], ["product_code"])
_add(SILVER, "slv_flight_operations", [
    s("flight_id", 60, True), s("schedule_id", 50), s("carrier_code", 10, True), s("flight_number", 10),
    s("tail_number", 20), s("origin_airport_code", 10, True), s("destination_airport_code", 10, True),
    s("route_id", 30), c("flight_date", "date", True), c("scheduled_departure_ts", "timestamp_ntz"),
    c("actual_departure_ts", "timestamp_ntz"), s("actual_departure_source", 30),
    c("scheduled_arrival_ts", "timestamp_ntz"), c("actual_arrival_ts", "timestamp_ntz"),
    s("actual_arrival_source", 30), c("delay_minutes", "int"), c("taxi_out_minutes", "int"),
    c("taxi_in_minutes", "int"), c("flight_distance_miles", "decimal(10,2)"), c("block_hours", "decimal(6,2)"),
    c("cancelled_flag", "boolean", True, False), c("diverted_flag", "boolean", True, False), *_silver_tail()],
    ["schedule_id"])
_add(SILVER, "slv_flight_events", [
    s("event_id", 64, True), s("flight_id", 60), s("event_type_code", 20),
    c("event_timestamp", "timestamp_ntz", True), s("producer_system", 100), s("consumer_system", 100),
    c("message_size_bytes", "int"), c("event_count", "int", True, 1), *_silver_tail()], ["event_id"],
    [c("published_at", "timestamp_ntz")])
_add(SILVER, "slv_aircraft_maintenance", [
    s("maintenance_id", 50, True), s("tail_number", 20, True), s("maintenance_type", 50),
    c("maintenance_start_ts", "timestamp_ntz"), c("maintenance_end_ts", "timestamp_ntz"),
    c("downtime_hours", "decimal(10,2)"), c("total_labor_hours", "decimal(10,2)"), s("primary_technician_id", 50),
    c("parts_count", "int"), c("discrepancy_count", "int"), s("station_code", 10), *_silver_tail()],
    ["maintenance_id"])
_add(SILVER, "slv_subscription", [
    s("subscription_id", 50, True), s("customer_id", 50, True), s("product_code", 50, True),
    c("start_date", "date"), c("end_date", "date"), s("subscription_tier", 50), s("subscription_status", 50),
    *_silver_tail()], ["subscription_id"])
_add(SILVER, "slv_flight_history", [
    s("history_id", 50, True), s("carrier_code", 10), s("origin_airport_code", 10),
    s("destination_airport_code", 10), s("route_id", 30), c("flight_date", "date", True),
    c("delay_minutes", "int"), c("cancelled_flag", "boolean", True, False), c("load_factor", "decimal(5,2)"),
    s("data_source", 100), *_silver_tail(with_source=False)], ["history_id"], [c("year", "int")])

_add(GOLD, "dim_date", [
    c("date_key", "int", True), c("date", "date", True), c("day", "smallint", True), c("week", "smallint", True),
    c("month", "smallint", True), c("quarter", "smallint", True), c("year", "smallint", True),
    c("fiscal_year", "smallint", True), c("fiscal_quarter", "smallint", True),
    c("is_weekend_flag", "boolean", True), c("business_day_flag", "boolean", True),
    c("holiday_flag", "boolean", True, False)], ["date_key"])
_add(GOLD, "dim_airline", [
    c("airline_key", "int"), s("airline_code", 20, True), s("airline_name", 200, True), s("country", 100),
    s("alliance", 100), s("carrier_type", 50), c("active_flag", "boolean", True, True), *_gold_tail()],
    ["airline_code"])
_add(GOLD, "dim_aircraft", [
    c("aircraft_key", "int"), s("tail_number", 20, True), s("aircraft_type", 100), s("manufacturer", 100),
    c("delivery_year", "smallint"), c("retirement_year", "smallint"), c("operator_airline_key", "int"),
    c("effective_start_date", "date", True), c("effective_end_date", "date"),
    c("is_current_flag", "boolean", True, True), *_gold_tail()], ["tail_number", "effective_start_date"],
    [s("operator_airline_code", 10)])
_add(GOLD, "dim_event_type", [
    c("event_type_key", "int"), s("event_type_name", 200, True), s("event_category", 100),
    s("description", 1000), *_gold_tail()], ["event_type_code"], [s("event_type_code", 20, True)])
_add(GOLD, "dim_airport", [
    c("airport_key", "int"), s("airport_code", 20, True), s("airport_name", 200), s("city", 100),
    s("country", 100), s("region", 100), s("iata_code", 10), s("icao_code", 10), c("latitude", "decimal(9,6)"),
    c("longitude", "decimal(9,6)"), s("timezone", 50), *_gold_tail()], ["airport_code"])
_add(GOLD, "dim_route", [
    c("route_key", "int"), c("origin_airport_key", "int"), c("destination_airport_key", "int"),
    c("route_distance_miles", "decimal(10,2)"), s("region", 100), s("route_type", 50),
    s("domestic_international", 20), *_gold_tail()], ["route_id"], [s("route_id", 30, True)])
_add(GOLD, "dim_customer", [
    c("customer_key", "int"), s("customer_name", 200, True), s("customer_type", 50), s("country", 100),
    s("segment", 100), c("active_flag", "boolean", True, True), *_gold_tail()], ["customer_id"],
    [s("customer_id", 50, True)])
_add(GOLD, "dim_data_product", [
    c("product_key", "int"), s("product_name", 200, True), s("domain", 100), s("delivery_type", 50),
    s("description", 1000), c("active_flag", "boolean", True, True), *_gold_tail()], ["product_code"],
    [s("product_code", 50, True)])
_add(GOLD, "fact_flight_operations", [
    c("flight_key", "bigint"), c("date_key", "int", True), c("airline_key", "int"), c("aircraft_key", "int"),
    c("route_key", "int"), c("origin_airport_key", "int"), c("destination_airport_key", "int"),
    s("schedule_id", 50), c("scheduled_departure_ts", "timestamp_ntz"), c("actual_departure_ts", "timestamp_ntz"),
    c("scheduled_arrival_ts", "timestamp_ntz"), c("actual_arrival_ts", "timestamp_ntz"), c("delay_minutes", "int"),
    c("taxi_out_minutes", "int"), c("taxi_in_minutes", "int"), c("flight_distance_miles", "decimal(10,2)"),
    c("block_hours", "decimal(6,2)"), c("cancelled_flag", "boolean", True, False),
    c("diverted_flag", "boolean", True, False), *_gold_tail()], ["flight_id"], [s("flight_id", 60, True)])
_add(GOLD, "fact_flight_events", [
    c("event_key", "bigint"), c("flight_key", "bigint"), c("event_type_key", "int"), c("date_key", "int", True),
    c("event_timestamp", "timestamp_ntz"), s("producer_system", 100), s("consumer_system", 100),
    c("message_size_bytes", "int"), c("event_count", "int"), *_gold_tail()], ["event_id"],
    [s("event_id", 64, True), s("flight_id", 60), c("published_at", "timestamp_ntz")])
_add(GOLD, "fact_aircraft_utilization", [
    c("utilization_key", "bigint"), c("date_key", "int", True), c("aircraft_key", "int"),
    c("operator_airline_key", "int"), c("flight_count", "int", True, 0), c("utilization_hours", "decimal(10,2)"),
    c("ground_hours", "decimal(10,2)"), c("maintenance_hours", "decimal(10,2)"),
    c("available_hours", "decimal(10,2)"), c("total_labor_hours", "decimal(10,2)"), c("total_parts_used", "int"),
    c("total_discrepancies", "int"), c("average_delay_minutes", "decimal(10,2)"), *_gold_tail()],
    ["tail_number", "date_key"], [s("tail_number", 20)])
_add(GOLD, "fact_route_performance", [
    c("route_perf_key", "bigint"), c("date_key", "int", True), c("route_key", "int"),
    c("flight_count", "int", True, 0), c("delay_count", "int", True, 0), c("cancel_count", "int", True, 0),
    c("avg_delay_minutes", "decimal(10,2)"), c("otp_percentage", "decimal(5,2)"), *_gold_tail()],
    ["route_id", "date_key"], [s("route_id", 30)])
_add(GOLD, "fact_flight_history", [
    c("history_key", "bigint"), c("flight_key", "bigint"), c("airline_key", "int"), c("route_key", "int"),
    c("date_key", "int", True), c("delay_minutes", "int"), c("cancelled_flag", "boolean", True, False),
    c("load_factor", "decimal(5,2)"), s("data_source", 100), *_gold_tail()], ["history_id"],
    [s("history_id", 50, True), c("year", "int")])
_add(GOLD, "fact_product_subscriptions", [
    c("subscription_key", "bigint"), c("customer_key", "int"), c("product_key", "int"), c("start_date", "date"),
    c("end_date", "date"), s("subscription_tier", 50), s("subscription_status", 50), *_gold_tail()],
    ["subscription_id"], [s("subscription_id", 50, True)])


def contract(name: str) -> Contract:
    return SILVER.get(name) or GOLD[name]
