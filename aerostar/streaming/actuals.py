"""The flight fact kept current while gate and wheels messages stream in.

The fact starts from the schedule and the trackers. Airline messages then replace tracker times as they arrive, and delay, taxi
and block values follow. The state that lasts is one row per leg with the earliest OUT, OFF, ON and IN time seen so far. As a minimum
never depends on order, re-sent, corrected and late messages, any split into micro-batches and a batch that is run twice after a
crash all end in the same rows. There is no watermark, so no message is too late.

State, fact and the tracker times to fall back on have a slice per month. A micro-batch reads and writes only the months that its
messages name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostar.contracts import GOLD
from aerostar.functions import expressions as X
from aerostar.operators.consolidate import sorted_sources
from aerostar.plans.silver import MILESTONES, OOOOI, milestones_of
from aerostar.plans.warehouse import FLIGHT_FACT, Warehouse, month_of, months_of
from aerostar.sources.store import TableStore
from aerostar.streaming.source import stream_feed

TIMES = "leg_milestones"
FALLBACK = "leg_tracker_times"
TIMES_SCHEMA = "flight_id string, date_key int, " + ", ".join(f"{c} timestamp_ntz" for c in MILESTONES.values())
MEASURES = ["actual_departure_ts", "actual_arrival_ts", "delay_minutes", "taxi_out_minutes", "taxi_in_minutes", "block_hours",
            "source_system"]


def keep_fallback_times(w: Warehouse) -> None:
    """Keep the times that trackers gave to each loaded flight. Call it after each load of the fact from Silver flights."""
    legs = w.silver("slv_flight_operations").where(~F.col("cancelled_flag")).select(
        "flight_id", "schedule_id", F.col("actual_departure_ts").alias("_dep"), F.col("actual_departure_source").alias("_dep_from"),
        F.col("actual_arrival_ts").alias("_arr"), F.col("actual_arrival_source").alias("_arr_from"),
        F.col("taxi_out_minutes").alias("_taxi_out"), F.col("taxi_in_minutes").alias("_taxi_in"),
        month_of(X.date_key("flight_date")).alias("month"))
    w.store.write_slices(FALLBACK, legs, "month", sorted(w.store.committed_slices(FALLBACK)))


def with_actuals(flights: DataFrame, fallback: DataFrame, times: DataFrame, run_ts) -> DataFrame:
    """Flight rows with the actual times now known. Rows that do not change keep their update time, as do cancelled ones."""
    legs = flights.join(fallback, ["flight_id", "schedule_id"]).join(times, "flight_id")
    departure, arrival = F.coalesce("out_ts", "_dep"), F.coalesce("in_ts", "_arr")
    found = {
        "actual_departure_ts": departure, "actual_arrival_ts": arrival,
        "delay_minutes": X.elapsed_minutes("scheduled_departure_ts", departure),
        "taxi_out_minutes": F.coalesce(X.elapsed_minutes("out_ts", "off_ts"), "_taxi_out"),
        "taxi_in_minutes": F.coalesce(X.elapsed_minutes("on_ts", "in_ts"), "_taxi_in"),
        "block_hours": X.hours_between(departure, arrival, 6),
        "source_system": sorted_sources(
            F.lit("SCHEDULE"), F.when(F.col("out_ts").isNotNull(), OOOOI).otherwise(F.col("_dep_from")),
            F.when(F.col("in_ts").isNotNull(), OOOOI).otherwise(F.col("_arr_from"))),
    }
    types = {f.name: f.dataType for f in flights.schema.fields}
    new = legs.select("flight_key", F.struct(*[found[c].cast(types[c]).alias(c) for c in MEASURES]).alias("_new"))
    old = F.struct(*[F.col(c) for c in MEASURES])
    changed = F.col("_new").isNotNull() & ~old.eqNullSafe(F.col("_new"))
    return flights.join(new, "flight_key", "left").withColumn("_changed", changed).select(*[
        F.when(F.col("_changed"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in MEASURES
        else F.when(F.col("_changed"), F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c) if c == "dw_updated_ts"
        else F.col(c) for c in flights.columns])


def apply_messages(store: TableStore, messages: DataFrame, run_ts, target: str = FLIGHT_FACT) -> list[str]:
    """Bring the fact up to date with some airline messages, in any order and any number of times. Returns the months written."""
    seen = milestones_of(messages).where("carrier_code is not null and flight_number is not null and flight_date is not null")
    fresh = seen.select(X.flight_hash("carrier_code", "flight_number", "flight_date").alias("flight_id"),
                        X.date_key("flight_date").alias("date_key"), *MILESTONES.values())
    months = sorted(months_of(messages.select(X.date_key(X.parse_date("flight_date", X.ISO_DATE)).alias("date_key")).dropna()))
    known = store.read(TIMES, TIMES_SCHEMA, months).unionByName(fresh)
    times = known.groupBy("flight_id", "date_key").agg(*[F.min(c).alias(c) for c in MILESTONES.values()])
    store.write_slices(TIMES, times.withColumn("month", month_of()), "month")
    flights, fallback = (sorted(set(months) & set(store.committed_slices(name))) for name in (target, FALLBACK))
    if not flights or not fallback:
        return []
    updated = with_actuals(store.read(target, GOLD[FLIGHT_FACT].schema, flights), store.read(FALLBACK, slices=fallback),
                           store.read(TIMES, TIMES_SCHEMA, months).drop("date_key"), run_ts)
    return store.write_slices(target, updated.withColumn("month", month_of()), "month", flights)


def start_actuals_stream(spark: SparkSession, messages: str, store: TableStore, checkpoint: str, run_ts,
                         target: str = FLIGHT_FACT, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over the airline message feed; progress is checkpointed in ``checkpoint``.

    A micro-batch writes the months of its messages again, so it takes in as many bytes of messages as the fact holds."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_messages(store, batch, run_ts, target)

    stream = stream_feed(spark, "ooooi_feed", messages, max_files_per_trigger, store.size(target))
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
