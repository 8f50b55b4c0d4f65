"""Lookups through a bridge, EXISTS with partition pruning, aircraft versions in one pass, days that changed, and deliveries
that arrive in the wrong order, on small cases worked by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aerostar.operators.checks import changed_days
from aerostar.operators.consolidate import concat_sources, sorted_sources
from aerostar.operators.lookups import exists_in, link_parent_fact, members_via_bridge
from aerostar.plans import gold as G
from aerostar.plans import silver as S
from aerostar.plans.warehouse import Warehouse
from aerostar.sources.store import TableStore
from aerostar.streaming.events import start_event_stream, visible_events
from feeds_builder import ts, write_feeds


def test_members_are_found_through_their_attributes_or_not_at_all(spark):
    bridge = spark.createDataFrame([("A", "one", None), ("B", "two", "x"), ("C", "two", "x"), ("D", "gone", "x")],
                                   "code string, name string, kind string")
    dim = spark.createDataFrame([(1, "one", None), (2, "two", "x"), (3, "two", "x")], "k int, name string, kind string")
    got = members_via_bridge(bridge, dim, "code", ["name", "kind"], "k").orderBy("code").collect()
    assert [tuple(r) for r in got] == [("A", 1, 1), ("B", 2, None), ("C", 2, None), ("D", 0, None)]


def test_exists_reads_only_the_partitions_it_needs(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    spark.range(3000).selectExpr("id", "cast(1990 + id % 30 as int) as year").write.partitionBy("year").parquet(path)
    few = spark.createDataFrame([(2001, 5), (2001, 11), (1995, 7)], "year int, weight int").where("weight > 6")
    few.write.parquet(os.path.join(scratch_dir, "few"))
    few = spark.read.parquet(os.path.join(scratch_dir, "few")).where("weight > 6")
    found = exists_in(spark.read.parquet(path), few, ["year"])
    assert found.count() == 200
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()


def test_rows_without_a_parent_skip_the_join(spark):
    child = spark.createDataFrame([("e1", "f1"), ("e2", None), ("e3", "f9")], "event_id string, flight_id string")
    parent = spark.createDataFrame([("f1", 7)], "flight_id string, flight_key long")
    got = link_parent_fact(child, parent, "flight_id", "flight_key")
    assert sorted((r.event_id, r.flight_key) for r in got.collect()) == [("e1", 7), ("e2", None), ("e3", None)]


def test_source_lists_are_sorted_and_distinct(spark):
    rows = spark.createDataFrame([("SCHEDULE", "OOOOI", "FR24"), ("SCHEDULE", None, "OOOOI+SCHEDULE")], "a string, b string, c string")
    listed = rows.select(sorted_sources("a", "b", "c").alias("s"))
    assert [r.s for r in listed.collect()] == ["FR24+OOOOI+SCHEDULE", "OOOOI+SCHEDULE"]
    assert listed.agg(concat_sources(listed.s)).first()[0] == "FR24+OOOOI+SCHEDULE"


def test_changed_days(spark):
    schema = "route_id string, date_key int, flight_count int, delay int"
    before = spark.createDataFrame([("A", 1, 2, 5), ("B", 1, 1, None), ("A", 2, 1, 1), ("A", 3, 4, 0)], schema)
    after = spark.createDataFrame([("A", 1, 2, 6), ("B", 1, 1, None), ("A", 2, 1, 1), ("C", 4, 3, 0)], schema)
    got = {r.date_key: tuple(r)[1:] for r in changed_days(before, after, "route_id", ["flight_count", "delay"]).collect()}
    assert got == {1: (0, 0, 1, 3, 3), 3: (0, 1, 0, 4, 0), 4: (1, 0, 0, 0, 3)}


@pytest.fixture()
def feeds(spark, scratch_dir):
    """Made-up feeds: an aircraft that changes operator twice and misses an extract; deliveries of two messages."""
    extracts = [("2024-01-01", "AA"), ("2024-02-01", "BB"), ("2024-04-01", "BB"), ("2024-05-01", "AA")]
    airline = {"icao_code": None, "operating_status": "ACTIVE", "extracted_at": ts("2024-01-01 00:00:00")}
    payload = '{"flight":null,"type":"%s","ts":"2024-01-01T03:21:16Z","producer":"P","consumer":"C","bytes":5}'
    return write_feeds(spark, scratch_dir, {
        "airline_master": [{"iata_code": c, "airline_name": c, **airline} for c in ("AA", "BB")],
        "aircraft_registry": [{"snapshot_date": dt.date.fromisoformat(d), "tail_number": "N-1", "serial_number": "1",
                               "aircraft_type": d, "operator_code": o} for d, o in extracts],
        "event_type_ref": [{"event_type_code": "OUT", "event_type_name": "Out", "updated_at": ts("2024-01-01 00:00:00")}],
        "holidays": [{"holiday_date": dt.date(2024, 1, 15), "holiday_name": "Made-up day"}],
        "flight_schedule": [{"schedule_id": "S1", "scheduled_departure": "2024-01-15T10:00:00Z"}],
        "flight_messages": [
            {"message_id": "M1", "published_at": ts("2024-01-01 00:00:00"), "payload": "{broken"},
            {"message_id": "M1", "published_at": ts("2024-01-02 00:00:00"), "payload": payload % "OUT"},
            {"message_id": "M2", "published_at": ts("2024-01-01 00:00:00"), "payload": payload % "UNKNOWN"},
            {"message_id": "M2", "published_at": ts("2024-01-02 00:00:00"), "payload": payload % "OUT"},
            {"message_id": "M3", "published_at": ts("2024-01-02 00:00:00"), "payload": payload % "OUT"}],
    })


def test_versions_in_one_pass_equal_one_merge_per_extract(spark, feeds, scratch_dir):
    w = Warehouse(spark, feeds, os.path.join(scratch_dir, "wh"))
    extracts = S.slv_aircraft(feeds, w.silver("slv_airline"), w.run_ts, every_extract=True)
    versions = G.aircraft_versions(extracts, w.dim("dim_airline"), w.run_ts).orderBy("aircraft_key").collect()
    assert [(r.effective_start_date.month, r.aircraft_type[5:7], r.is_current_flag) for r in versions] == [
        (1, "01", False), (2, "04", False), (5, "05", True)]
    assert [r.effective_end_date for r in versions] == [dt.date(2024, 1, 31), dt.date(2024, 4, 30), None]
    assert versions == w.dim("dim_aircraft").orderBy("aircraft_key").select(*versions[0].__fields__).collect()


def test_holidays_come_from_their_feed(spark, feeds, scratch_dir):
    days = Warehouse(spark, feeds, os.path.join(scratch_dir, "wh")).dim("dim_date").where("holiday_flag").collect()
    assert [(r.date_key, r.business_day_flag) for r in days] == [(20240115, False)]


def test_the_first_delivery_counts_even_if_it_is_rejected(spark, feeds, scratch_dir):
    w = Warehouse(spark, feeds, os.path.join(scratch_dir, "wh"))
    assert [r.event_id for r in w.silver("slv_flight_events").where("dq_valid_flag").collect()] == ["M3"]
    assert w.quarantine("slv_flight_events").count() == 1
    # The stream gets each delivery in a batch of its own, the later ones first or last.
    flights = w.gold_or_empty("fact_flight_operations")
    for name, order in (("early", "published_at"), ("late", "published_at desc")):
        folder, store = os.path.join(scratch_dir, name), TableStore(spark, os.path.join(scratch_dir, f"{name}-wh"))
        rows = feeds("flight_messages").orderBy(*[c for c in ("message_id",)]).collect()
        rows.sort(key=lambda r: r.published_at, reverse=order.endswith("desc"))
        for i, row in enumerate(rows):
            spark.createDataFrame([row], feeds("flight_messages").schema).coalesce(1).write.parquet(f"{folder}/{i}")
            start_event_stream(spark, f"{folder}/*", store, f"{folder}-checkpoint", w.silver("slv_event_type"), flights,
                               w.dim("dim_event_type"), w.run_ts).awaitTermination()
        assert [r.event_id for r in visible_events(store).collect()] == ["M3"]
