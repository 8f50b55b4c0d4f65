"""The event fact loaded continuously from the message table read as a stream.

Each micro-batch is parsed with the batch Silver rules, keyed, and committed as its own slice of the target, named by
the stream (its checkpoint) and the batch id. A replayed batch (after a crash between the slice commit and the stream's
own commit) finds its slice and is skipped, so no event is written twice; a batch that stopped mid-write left no commit
marker and is simply written again. Payloads that are not JSON objects go to a quarantine table of the same slices.
Deliveries of one message may arrive in any batch order: a row is only written when its message is new or was published
earlier than the stored delivery, and readers see, per event id, the earliest delivery, or nothing if that was rejected.
No watermark is used, so no late message is ever dropped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostar.contracts import GOLD
from aerostar.operators.merge import ACTION, INSERT, assign_surrogate_keys, latest_per_key, observed_counts
from aerostar.plans import gold as G
from aerostar.plans import silver as S
from aerostar.sources.store import TableStore
from aerostar.streaming.source import stream_feed

STREAM_TARGET = "fact_flight_events_stream"
REJECTED = "event_id string, published_at timestamp_ntz"


def visible_events(store: TableStore, target: str = STREAM_TARGET) -> DataFrame:
    """Per event id, the row of the earliest delivery (ties by the smaller event key), unless an earlier one was rejected."""
    rows = store.read(target, GOLD["fact_flight_events"].schema)
    best = latest_per_key(rows, ["event_id"], [F.asc_nulls_last("published_at"), F.asc("event_key")])
    rejected = store.read(f"{target}_rejected", REJECTED).groupBy("event_id").agg(F.min("published_at").alias("_rejected_at"))
    return best.join(rejected, "event_id", "left").where(
        F.col("_rejected_at").isNull() | (F.col("published_at") <= F.col("_rejected_at"))).drop("_rejected_at")


def _batch_writer(store: TableStore, target: str, event_types: DataFrame, flights: DataFrame,
                  dim_event_type: DataFrame, run_ts, stream_name: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        slice_name = f"stream-{stream_name}-batch-{batch_id:012d}"
        if slice_name in store.committed_slices(target):
            return
        slv, unparsable = S.events_from_messages(batch, event_types, run_ts)
        slv = slv.persist()  # read for the rejected events, the stored deliveries and the new rows
        store.write(f"{target}_quarantine", unparsable, slice_name=slice_name)
        # A rejected delivery hides all later ones of its message, whichever batch they come in.
        store.write(f"{target}_rejected", unparsable.select(F.col("message_id").alias("event_id"), "published_at").unionByName(
            slv.where(~F.col("dq_valid_flag")).select("event_id", "published_at")), slice_name=slice_name)
        rows = G.event_fact_rows(slv, flights, dim_event_type)
        existing = store.read(target, GOLD["fact_flight_events"].schema)
        # Only the stored deliveries of this batch's events are compared.
        seen = (existing.join(slv.where("dq_valid_flag").select("event_id"), "event_id", "left_semi")
                .groupBy("event_id").agg(F.min("published_at").alias("_seen_at")))
        fresh = rows.join(seen, "event_id", "left").where(
            F.col("_seen_at").isNull() | (F.col("published_at") < F.col("_seen_at"))).drop("_seen_at")
        keyed = assign_surrogate_keys(fresh, "event_key", ["date_key", "event_id"], store.last_key(target))
        ts = F.lit(run_ts).cast("timestamp_ntz")
        out = keyed.withColumns({"dw_created_ts": ts, "dw_updated_ts": ts}).select(*G.EVENT_COLUMNS)
        observed, seen = observed_counts(out.withColumn(ACTION, F.lit(INSERT)), slice_name, "event_key")
        store.write(target, observed.drop(ACTION), slice_name=slice_name,
                    before_commit=lambda path: store.keep_last_key(target, int(seen.get["last_key"] or 0)))
        slv.unpersist()

    return write_batch


def start_event_stream(spark: SparkSession, messages: str, store: TableStore, checkpoint: str,
                       event_types: DataFrame, flights: DataFrame, dim_event_type: DataFrame, run_ts,
                       target: str = STREAM_TARGET, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream over the message feed, a Parquet file or a folder of them; progress is checkpointed in
    ``checkpoint``. Raises ``FileNotFoundError`` if nothing is there.

    A micro-batch looks its events up in the stored ones, so it takes in as many bytes of messages as these hold."""
    stream = stream_feed(spark, "flight_messages", messages, max_files_per_trigger, store.size(target))
    stream_name = hashlib.sha1(checkpoint.encode()).hexdigest()
    writer = (stream.writeStream.foreachBatch(_batch_writer(store, target, event_types, flights, dim_event_type,
                                                            run_ts, stream_name))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
