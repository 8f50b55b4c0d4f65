"""Raw ("Bronze") feeds read with declared schemas; values are strings unless the feed types them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, TS, D, L, I = T.StringType(), T.TimestampNTZType(), T.DateType(), T.LongType(), T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "airline_master": _schema(
        ("iata_code", S), ("icao_code", S), ("airline_name", S), ("country", S), ("alliance", S),
        ("carrier_type_code", S), ("operating_status", S), ("source_system", S), ("extracted_at", TS)),
    "airport_master": _schema(
        ("iata_code", S), ("icao_code", S), ("airport_name", S), ("city", S), ("country", S), ("region", S),
        ("lat", S), ("lon", S), ("timezone", S), ("source_system", S)),
    "route_master": _schema(
        ("origin", S), ("destination", S), ("distance_miles", S), ("region", S), ("route_type", S),
        ("dom_intl_flag", S), ("source_system", S)),
    "event_type_ref": _schema(
        ("event_type_code", S), ("event_type_name", S), ("event_category", S), ("description", S),
        ("active", S), ("updated_at", TS)),
    "flight_schedule": _schema(
        ("schedule_id", S), ("carrier_code", S), ("flight_number", S), ("tail_number", S), ("origin", S),
        ("destination", S), ("scheduled_departure", S), ("scheduled_arrival", S), ("cancelled", S),
        ("diverted", S), ("received_at", TS)),
    "ooooi_feed": _schema(
        ("message_id", S), ("carrier_code", S), ("flight_number", S), ("flight_date", S), ("milestone", S),
        ("event_ts", S), ("received_at", TS)),
    "tracking_feed": _schema(
        ("provider", S), ("callsign", S), ("tail_number", S), ("flight_date", S), ("departure", S),
        ("arrival", S), ("taxi_out", S), ("taxi_in", S), ("received_at", TS)),
    "flight_messages": _schema(("message_id", S), ("published_at", TS), ("payload", S)),
    "aircraft_registry": _schema(
        ("snapshot_date", D), ("tail_number", S), ("aircraft_type", S), ("manufacturer", S),
        ("serial_number", S), ("delivery_dt", S), ("retirement_dt", S), ("operator_code", S),
        ("registry_country", S)),
    "holidays": _schema(("holiday_date", D), ("holiday_name", S), ("source_system", S)),
    "mro_work_orders": _schema(
        ("work_order_id", S), ("tail_number", S), ("wo_type_cd", S), ("open_ts", S), ("close_ts", S),
        ("station_code", S), ("received_at", TS)),
    "mro_lines": _schema(
        ("work_order_id", S), ("line_type", S), ("line_id", L), ("technician_id", S), ("labor_hours", S),
        ("detail", S)),
    "flight_history_archive": _schema(
        ("legacy_flight_id", S), ("carrier_code", S), ("origin", S), ("destination", S), ("flight_date", S),
        ("delay_minutes", S), ("cancelled", S), ("load_factor", S), ("data_source", S)),
    # Account, catalogue and order tables that stand in for the CRM, product and subscription feeds.
    "customer": _schema(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", T.DoubleType()), ("c_mktsegment", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
        ("p_retailprice", T.DoubleType())),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", T.DoubleType()),
        ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", T.DoubleType()),
        ("l_extendedprice", T.DoubleType()), ("l_discount", T.DoubleType()), ("l_tax", T.DoubleType()),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS)),
}


def feed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw feed with its declared schema; no inference."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(base_dir, name))


class Feeds:
    """Lazy access to every raw feed under one folder, optionally cut to rows received up to a time."""

    def __init__(self, spark: SparkSession, base_dir: str, received_until=None, arrival: dict[str, str] | None = None,
                 pending: Sequence[str] = ()):
        self.spark = spark
        self.base_dir = base_dir
        self.received_until = received_until
        self.arrival = arrival or ARRIVAL_CUT_FEEDS
        self.pending = pending

    def __call__(self, name: str) -> DataFrame:
        if name in self.pending:
            return self.spark.createDataFrame([], FEED_SCHEMAS[name])
        df = read_feed(self.spark, self.base_dir, name)
        if self.received_until is None or name not in self.arrival:
            return df
        column = self.arrival[name]
        return df.where(F.col(column) <= F.lit(self.received_until).cast(df.schema[column].dataType))

    def until(self, received_until) -> "Feeds":
        """Operational feeds cut to what was received up to a time; master data stays whole."""
        return Feeds(self.spark, self.base_dir, received_until)

    def without(self, *names: str) -> "Feeds":
        """The same feeds, of which some have no rows yet."""
        return Feeds(self.spark, self.base_dir, self.received_until, self.arrival, names)

    def as_of(self, time) -> "Feeds":
        """Every feed that says when its rows came, cut to what was known at a time."""
        return Feeds(self.spark, self.base_dir, time, {**ARRIVAL_CUT_FEEDS, **MASTER_TIMES})


# Feeds whose rows arrive over time, with their time of arrival: the cut of an incremental batch.
ARRIVAL_CUT_FEEDS = {feed: "received_at" for feed in ("flight_schedule", "ooooi_feed", "tracking_feed", "mro_work_orders")}
# Times of the other feeds that have one.
MASTER_TIMES = {"flight_messages": "published_at", "airline_master": "extracted_at", "event_type_ref": "updated_at",
                "aircraft_registry": "snapshot_date"}
