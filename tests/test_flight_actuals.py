"""The flight fact under a stream of airline messages, and loads that replace single months."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerostar.plans import queries as Q
from aerostar.plans.warehouse import FLIGHT_FACT
from aerostar.streaming.actuals import apply_messages, keep_fallback_times, start_actuals_stream

RUN = dt.datetime(2024, 4, 2)


@pytest.fixture(scope="module")
def base(spark, data_dir):
    return Q.shared_warehouse(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture()
def waiting(base):
    """A warehouse whose flights have had no airline message yet."""
    w = base.with_feeds(base.feeds.without("ooooi_feed"), label="actuals-test")
    w.load_flights(slv_flights=w.silver("slv_flight_operations"), dims=base.dims())
    keep_fallback_times(w)
    return w


def same_flights(w, base) -> bool:
    left, right = (x.drop("dw_created_ts", "dw_updated_ts") for x in (w.table(FLIGHT_FACT), base.flights()))
    return left.count() == right.count() > 0 and left.exceptAll(right).count() == 0


def test_any_batches_and_restarts_end_in_the_batch_load(spark, base, waiting, scratch_dir):
    folder, checkpoint = os.path.join(scratch_dir, "ooooi"), os.path.join(scratch_dir, "checkpoint")
    rows = base.feeds("ooooi_feed").withColumn("part", F.pmod(F.xxhash64("message_id", "milestone"), F.lit(4)))
    created = {r.flight_id: r.dw_created_ts for r in waiting.table(FLIGHT_FACT).collect()}
    for parts in ((3, 1), (2, 0)):  # the second run starts from the checkpoint of the first
        for part in parts:
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/{part}")
        start_actuals_stream(spark, folder + "/*", waiting.store, checkpoint, RUN, max_files_per_trigger=1).awaitTermination()
    assert same_flights(waiting, base)
    assert {r.flight_id: r.dw_created_ts for r in waiting.table(FLIGHT_FACT).collect()} == created
    # A batch that is run again changes nothing, update times included.
    before = waiting.table(FLIGHT_FACT).collect()
    apply_messages(waiting.store, rows.where("part = 2").drop("part"), dt.datetime(2024, 4, 3))
    assert sorted(waiting.table(FLIGHT_FACT).collect()) == sorted(before)


def test_many_small_files_write_the_fact_once(spark, base, waiting, scratch_dir):
    folder = os.path.join(scratch_dir, "ooooi")
    base.feeds("ooooi_feed").repartition(6).write.parquet(folder)
    stream = start_actuals_stream(spark, folder, waiting.store, os.path.join(scratch_dir, "checkpoint"), RUN)
    stream.awaitTermination()
    assert [p["batchId"] for p in stream.recentProgress if p["numInputRows"]] == [0]
    assert same_flights(waiting, base)


def test_messages_write_only_their_months(base, waiting):
    before = waiting.store.committed_slices(FLIGHT_FACT)
    january = base.feeds("ooooi_feed").where("flight_date like '2024-01-%'")
    assert apply_messages(waiting.store, january, RUN) == ["month=202401"]
    after = waiting.store.committed_slices(FLIGHT_FACT)
    assert {m for m in before if before[m] != after[m]} == {"month=202401"}
    unknown = january.limit(1).withColumn("flight_number", F.lit("99999"))
    rows = waiting.table(FLIGHT_FACT).count()
    apply_messages(waiting.store, unknown, RUN)
    assert waiting.table(FLIGHT_FACT).count() == rows


def test_upserts_and_refreshes_leave_other_months_alone(base):
    w = base.with_feeds(base.feeds, label="months-test")
    dims, flights = base.dims(), base.silver("slv_flight_operations")
    w.load_flights(slv_flights=flights, dims=dims)
    before = w.store.committed_slices(FLIGHT_FACT)
    last = w.store.last_key(FLIGHT_FACT)
    w.load_flights(slv_flights=flights.where("month(flight_date) = 2"), dims=dims, run_ts=RUN)
    after = w.store.committed_slices(FLIGHT_FACT)
    assert {m for m in before if before[m] != after[m]} == {"month=202402"}
    assert w.store.last_key(FLIGHT_FACT) == last == w.table(FLIGHT_FACT).agg(F.max("flight_key")).first()[0]
    assert same_flights(w, base)

    w.store.write("dim_date", base.dim("dim_date"))
    w.store.write("dim_route", base.dim("dim_route"))
    w.load_route_performance(flights=flights)
    before = w.store.committed_slices("fact_route_performance")
    w.load_route_performance(lambda d: d.between(F.lit("2024-02-10").cast("date"), F.lit("2024-02-14").cast("date")), flights)
    after = w.store.committed_slices("fact_route_performance")
    assert {m for m in before if before[m] != after[m]} == {"month=202402"}


def test_purged_flights_stay_out_of_later_loads(base):
    w = base.with_feeds(base.feeds, label="retention-test")
    dims, flights = base.dims(), base.silver("slv_flight_operations")
    w.load_flights(slv_flights=flights, dims=dims)
    last = w.store.last_key(FLIGHT_FACT)
    w.purge_flights(dt.date(2024, 2, 1))
    kept = w.table(FLIGHT_FACT).count()
    w.load_flights(slv_flights=flights, dims=dims, run_ts=RUN)
    assert 0 < w.table(FLIGHT_FACT).count() == kept
    assert w.table(FLIGHT_FACT).agg(F.min("date_key")).first()[0] >= 20240201
    assert w.store.last_key(FLIGHT_FACT) == last


def test_final_write_of_an_upsert_holds_no_lookups(base, monkeypatch):
    """The merge reads stored rows: the source for new keys and for the join, and the fact."""
    w, seen = base.with_feeds(base.feeds, label="plan-test"), []
    write = w.store.write_slices
    monkeypatch.setattr(w.store, "write_slices", lambda name, df, *a: (seen.append(df), write(name, df, *a))[1])
    w.load_flights(slv_flights=base.silver("slv_flight_operations"), dims=base.dims())
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "dim_" not in plan and plan.count("Join ") <= 4
