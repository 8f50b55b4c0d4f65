"""Plan shape, atomic publishing, restart of stopped loads and of the event stream."""

from __future__ import annotations

import datetime as dt
import os
import re
import threading
from functools import partial

import pytest
from pyspark.sql import functions as F

from aerostar.operators.merge import append_new, latest_by_max
from aerostar.plans import queries as Q
from aerostar.plans.warehouse import Warehouse
from aerostar.session import run_together
from aerostar.sources.store import TableStore
from aerostar.streaming.events import start_event_stream, visible_events
from feeds_builder import ts

BAD_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small_warehouse(spark, data_dir):
    return Q.shared_warehouse(spark, os.path.join(data_dir, "sf0.001"))


def test_fact_plans_have_no_nested_loops_or_python(small_warehouse):
    w = small_warehouse
    src = Q.G.flight_fact_source(w.silver("slv_flight_operations"), w.dims())
    plans = [_plan(src), _plan(Q.G.merge_flights(w.gold_or_empty("fact_flight_operations"), src, dt.datetime(2024, 4, 1))),
             _plan(Q.G.utilization_rows(w.silver("slv_flight_operations"), w.silver("slv_aircraft_maintenance"),
                                        w.dim("dim_aircraft"), dt.datetime(2024, 4, 1)))]
    for p in plans:
        for bad in BAD_OPERATORS:
            assert bad not in p


def test_arrival_cut_is_pushed_to_the_scan(spark, data_dir):
    from aerostar.sources.feeds import Feeds

    df = Feeds(spark, os.path.join(data_dir, "sf0.001")).until(dt.datetime(2024, 2, 15))("flight_schedule")
    plan = _plan(df.select("schedule_id"))
    assert "PushedFilters" in plan and "received_at" in plan


def test_stopped_write_is_invisible_and_restart_is_clean(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    df = spark.range(5).withColumnRenamed("id", "k")

    class Stop(BaseException):
        pass

    def stop(_path):
        raise Stop()

    with pytest.raises(Stop):
        store.write("t", df, before_commit=stop)
    assert not store.exists("t")
    store.write("t", df)
    assert sorted(r.k for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_rerun_changes_only_update_time(spark, small_warehouse):
    base = small_warehouse
    w = base.with_feeds(base.feeds, label="rerun-test")
    slv, dims = base.silver("slv_flight_operations"), base.dims()
    assert w.load_flights(run_ts=dt.datetime(2024, 4, 1), slv_flights=slv, dims=dims)[1] == 0
    first = {r.flight_id: r for r in w.table("fact_flight_operations").collect()}
    inserted, updated = w.load_flights(run_ts=dt.datetime(2024, 4, 2), slv_flights=slv, dims=dims)
    assert inserted == 0 and updated == len(first)
    for r in w.table("fact_flight_operations").collect():
        a, b = first[r.flight_id].asDict(), r.asDict()
        assert b.pop("dw_updated_ts") == dt.datetime(2024, 4, 2)
        a.pop("dw_updated_ts")
        assert a == b


def test_event_stream_restarts_without_duplicates(spark, small_warehouse, scratch_dir):
    from aerostar.sources.feeds import FEED_SCHEMAS

    base = small_warehouse
    schema = FEED_SCHEMAS["flight_messages"]
    src = os.path.join(scratch_dir, "messages")
    # Made-up bus messages: E1 is delivered twice, the later batch carrying the earlier delivery.
    payload = '{"flight":null,"type":"GATE_ARRIVE","ts":"2024-01-01T03:21:16Z","producer":"P","consumer":"C","bytes":5}'
    batches = [[("E1", ts("2024-01-02 00:00:00"), payload), ("E2", ts("2024-01-02 00:00:00"), payload)],
               [("E1", ts("2024-01-01 00:00:00"), payload), ("E3", ts("2024-01-03 00:00:00"), "{broken")]]
    store = TableStore(spark, os.path.join(scratch_dir, "wh"))
    ckpt = os.path.join(scratch_dir, "checkpoint")
    args = (base.silver("slv_event_type"), base.flights(), base.dim("dim_event_type"), dt.datetime(2024, 4, 1))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part-{i}"))
        # Each run resumes from the same checkpoint and picks up only the files that arrived since.
        q = start_event_stream(spark, os.path.join(src, "*"), store, ckpt, *args)
        q.awaitTermination()
    got = {r.event_id: r for r in visible_events(store).collect()}
    assert sorted(got) == ["E1", "E2"]
    assert got["E1"].published_at == ts("2024-01-01 00:00:00")
    keys = [r.event_key for r in got.values()]
    assert len(set(keys)) == len(keys)
    # Running again from the checkpoint with no new files writes nothing.
    q = start_event_stream(spark, os.path.join(src, "*"), store, ckpt, *args)
    q.awaitTermination()
    assert visible_events(store).count() == 2
    assert store.read("fact_flight_events_stream").count() == 3


def test_event_stream_over_a_folder_equals_the_batch_load(spark, small_warehouse, scratch_dir):
    base = small_warehouse
    folder = os.path.join(scratch_dir, "flight_messages.parquet")
    base.feeds("flight_messages").repartition(5).write.parquet(folder)
    store, ckpt = TableStore(spark, os.path.join(scratch_dir, "wh")), os.path.join(scratch_dir, "checkpoint")
    args = (base.silver("slv_event_type"), base.flights(), base.dim("dim_event_type"), dt.datetime(2024, 4, 1))
    start_event_stream(spark, folder, store, ckpt, *args, max_files_per_trigger=2).awaitTermination()
    columns = ["event_id", "flight_key", "event_type_key", "date_key", "event_count", "published_at"]
    streamed, loaded = (df.select(columns) for df in (visible_events(store), base.events()))
    assert streamed.count() == loaded.count() > 0
    assert streamed.exceptAll(loaded).count() == 0
    assert store.read("fact_flight_events_stream_quarantine").count() == base.quarantine("slv_flight_events").count()
    with pytest.raises(FileNotFoundError):
        start_event_stream(spark, folder + "-missing", store, ckpt, *args)
    # Without a limit, many small files are one batch.
    store = TableStore(spark, os.path.join(scratch_dir, "wh-2"))
    start_event_stream(spark, folder, store, ckpt + "-2", *args).awaitTermination()
    assert len(store.committed_slices("fact_flight_events_stream")) == 1
    assert visible_events(store).select(columns).exceptAll(loaded).count() == 0


def test_second_nightly_run_carries_new_values_and_keeps_keys(small_warehouse):
    feeds = small_warehouse.feeds
    w = small_warehouse.with_feeds(feeds.until(dt.datetime(2024, 2, 15)), label="nightly-test")
    w.nightly()
    keys = {"fact_flight_operations": ("flight_id", "flight_key"), "dim_airline": ("airline_code", "airline_key"),
            "fact_flight_events": ("event_id", "event_key")}
    before = {t: dict(w.table(t).select(*c).collect()) for t, c in keys.items()}
    versions = w.table("dim_aircraft").drop("dw_updated_ts").collect()
    second = Warehouse(w.spark, feeds, w.store.root, dt.datetime(2024, 4, 2))
    audit = second.nightly()
    assert audit.where("status = 'FAILED'").count() == 0
    after = {t: dict(second.table(t).select(*c).collect()) for t, c in keys.items()}
    for table, old in before.items():
        assert old.items() <= after[table].items()
        assert len(set(after[table].values())) == len(after[table])
    assert sorted(second.table("dim_aircraft").drop("dw_updated_ts").collect()) == sorted(versions)
    once = {r.flight_id: r.delay_minutes for r in small_warehouse.flights().collect()}
    assert {r.flight_id: r.delay_minutes for r in second.table("fact_flight_operations").collect()} == once


def test_the_newest_row_carries_each_value_once(spark):
    """Its text is neither shuffled nor sorted twice, and ties on the time are still broken by the other columns."""
    df = spark.createDataFrame([("a", 1, "old", None), ("a", 2, "b", 5), ("a", 2, "c", None), ("b", None, None, None)],
                               "key string, changed int, text string, size int")
    newest = latest_by_max(df, ["key"], ["changed"], count_as="versions")
    aggregate = re.search("Aggregate .*", newest._jdf.queryExecution().optimizedPlan().toString()).group()
    assert [len(re.findall(rf"\b{c}#\d+", aggregate)) for c in ("changed", "text", "size")] == [1, 1, 1]
    assert sorted(map(tuple, newest.collect())) == [("a", 2, "c", None, 3), ("b", None, None, None, 1)]


def test_reloading_an_archive_year_reads_its_source_once(spark, scratch_dir):
    w = Warehouse(spark, None, scratch_dir)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(history_id):
        read.add(1)
        return history_id

    rows = spark.createDataFrame(
        [(f"h{i}", None, 1, 2, 20100100 + i, 5, False, None, "OLD", "ARCHIVE", 2010) for i in range(1, 9)],
        "history_id string, flight_key bigint, airline_key int, route_key int, date_key int, delay_minutes int, "
        "cancelled_flag boolean, load_factor decimal(5,2), data_source string, source_system string, year int")
    w.backfill_history(source=rows.where("date_key < 20100107"))
    assert w.reload_history_year(2010, rows.withColumn("history_id", seen.asNondeterministic()("history_id"))) == (2, 6)
    assert read.value == 8
    assert {r.history_id: r.history_key for r in w.table("fact_flight_history").collect()} == {f"h{i}": i for i in range(1, 9)}


def test_loads_side_by_side_keep_all_rows_that_they_append(spark, scratch_dir):
    store, both = TableStore(spark, scratch_dir), threading.Barrier(2, timeout=60)
    listed = store._children

    def listed_by_both(path):
        found = listed(path)
        both.wait()
        return found

    store._children = listed_by_both
    run_together(spark, *[partial(store.append, "log", spark.range(i, i + 1)) for i in (1, 2)])
    assert sorted(r.id for r in TableStore(spark, scratch_dir).read("log").collect()) == [1, 2]


def test_side_by_side_loads_end_before_an_error_is_raised(spark):
    done = []
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1 / 0, lambda: done.append(1), lambda: done.append(2))
    assert sorted(done) == [1, 2]


def test_first_load_is_not_joined_with_its_empty_table(spark, scratch_dir):
    rows = spark.range(5)
    new = append_new(TableStore(spark, scratch_dir).read("events", rows.schema), rows, ["id"])
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()
    assert new.count() == 5
