"""Small worked cases for the operators, each with inputs the test builds itself.

All airlines, airports, flights, work orders and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.contracts import GOLD
from aerostar.functions import expressions as X
from aerostar.operators import checks as Q
from aerostar.operators.conform import QualityGateError, dq_gate, gate_verdict
from aerostar.operators.consolidate import concat_sources
from aerostar.operators.dimensions import build_calendar, scd2_merge
from aerostar.operators.lookups import default_unknown_member, lookup_as_of, lookup_key
from aerostar.operators.merge import (ACTION, append_new, assign_surrogate_keys, latest_by_max, latest_per_key,
                                      merge_upsert)
from aerostar.plans import gold as G
from aerostar.plans import reports as R
from aerostar.plans import silver as S
from feeds_builder import ts, write_feeds

D = dt.date
RUN = dt.datetime(2024, 4, 1, 2, 0, 0)


def test_gate_fail_and_filter(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, dq_valid_flag boolean")
    with pytest.raises(QualityGateError) as err:
        dq_gate(df, policy="fail")
    assert err.value.invalid_rows == 2
    assert [r.id for r in dq_gate(df, policy="filter").collect()] == [1]
    assert gate_verdict(df).first().asDict() == {"total_rows": 3, "invalid_rows": 2, "verdict": "FAIL"}


def test_latest_per_key_and_ties(spark):
    rows = [("k", ts("2024-01-01 10:00:00"), "a"), ("k", ts("2024-01-01 11:00:00"), "b"),
            ("k", ts("2024-01-01 11:00:00"), "c"), ("k", ts("2024-01-01 11:00:00"), "c")]
    df = spark.createDataFrame(rows, "key string, updated_ts timestamp_ntz, v string")
    picks = {latest_per_key(df.repartition(n), ["key"], [F.desc("updated_ts")]).first().v for n in (1, 3, 7)}
    assert picks == {"b"}
    assert latest_by_max(df.repartition(5), ["key"], ["updated_ts"]).first().v == "c"
    ties = Q.check_dedup_ties(df, ["key"], "updated_ts").collect()
    assert [(r.key, r.tied_rows) for r in ties] == [("k", 2)]


def test_surrogate_keys_equal_global_rank(spark):
    ids = [f"{i:05d}" for i in range(500)]
    df = spark.createDataFrame([(20240100 + i % 7, x) for i, x in enumerate(ids)], "date_key int, id string")
    expected = sorted((r.date_key, r.id) for r in df.collect())
    for parts in (1, 4, 9):
        got = assign_surrogate_keys(df.repartition(parts), "k", ["date_key", "id"], start_after=10).collect()
        by_key = sorted(got, key=lambda r: r.k)
        assert [r.k for r in by_key] == list(range(11, 511))
        assert [(r.date_key, r.id) for r in by_key] == expected


def _aircraft_dim(spark):
    return spark.createDataFrame([], GOLD["dim_aircraft"].schema)


def _aircraft_source(spark, tail, op):
    return spark.createDataFrame(
        [(tail, "A320", "Aerowerk", 2010, None, None, op, "REGISTRY")],
        "tail_number string, aircraft_type string, manufacturer string, delivery_year smallint, "
        "retirement_year smallint, operator_airline_key int, operator_airline_code string, source_system string")


def test_scd2_versions_on_operator_change(spark):
    cols = GOLD["dim_aircraft"].names
    dim = scd2_merge(_aircraft_dim(spark), _aircraft_source(spark, "N1", "AA"), "tail_number",
                     ["operator_airline_code"], G.AIRCRAFT_ATTRS, D(2024, 1, 1), RUN, "aircraft_key", cols).drop(ACTION)
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    dim2 = scd2_merge(dim, _aircraft_source(spark, "N1", "BA"), "tail_number", ["operator_airline_code"],
                      G.AIRCRAFT_ATTRS, D(2024, 1, 16), RUN, "aircraft_key", cols).drop(ACTION)
    rows = sorted(dim2.collect(), key=lambda r: r.effective_start_date)
    assert [(r.aircraft_key, r.effective_start_date, r.effective_end_date, r.is_current_flag,
             r.operator_airline_code) for r in rows] == [
        (1, D(2024, 1, 1), D(2024, 1, 15), False, "AA"), (2, D(2024, 1, 16), None, True, "BA")]
    assert Q.check_scd2_integrity(dim2, "tail_number").count() == 0
    # An as-of lookup finds no version before the first, then each version in its range.
    flights = spark.createDataFrame([("f0", "N1", D(2023, 12, 31)), ("f1", "N1", D(2024, 1, 15)),
                                     ("f2", "N1", D(2024, 1, 16))], "flight_id string, tail_number string, d date")
    got = {r.flight_id: r.aircraft_key for r in lookup_as_of(flights, dim2, "tail_number", "d", "aircraft_key")
           .collect()}
    assert got == {"f0": None, "f1": 1, "f2": 2}
    miss = Q.check_as_of_coverage(flights, dim2, "tail_number", "d").collect()
    assert [(r.flight_id, r.reason) for r in miss] == [("f0", "BEFORE_FIRST_VERSION")]


def test_scd2_rejects_stale_snapshot(spark):
    from aerostar.operators.dimensions import StaleSnapshotError

    cols = GOLD["dim_aircraft"].names
    dim = scd2_merge(_aircraft_dim(spark), _aircraft_source(spark, "N1", "AA"), "tail_number",
                     ["operator_airline_code"], G.AIRCRAFT_ATTRS, D(2024, 2, 1), RUN, "aircraft_key", cols).drop(ACTION)
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    with pytest.raises(StaleSnapshotError):
        scd2_merge(dim, _aircraft_source(spark, "N1", "BA"), "tail_number", ["operator_airline_code"],
                   G.AIRCRAFT_ATTRS, D(2024, 1, 1), RUN, "aircraft_key", cols)
    with pytest.raises(StaleSnapshotError):  # also if the old extract does not know the newer aircraft
        scd2_merge(dim, _aircraft_source(spark, "N2", "BA"), "tail_number", ["operator_airline_code"],
                   G.AIRCRAFT_ATTRS, D(2024, 1, 1), RUN, "aircraft_key", cols)


def test_lookup_miss_and_unknown_member(spark):
    facts = spark.createDataFrame([("f1", "ZZ")], "flight_id string, carrier_code string")
    dim = spark.createDataFrame([(1, "AA")], "airline_key int, airline_code string")
    out = lookup_key(facts, dim, {"carrier_code": "airline_code"}, "airline_key")
    assert out.first().airline_key is None
    assert default_unknown_member(out, ["airline_key"]).first().airline_key == -1


def test_upsert_null_overwrites_and_keeps_key(spark):
    cols = ["k", "id", "delay", "dw_created_ts", "dw_updated_ts"]
    target = spark.createDataFrame([(7, "f1", 10, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))],
                                   "k bigint, id string, delay int, dw_created_ts timestamp_ntz, "
                                   "dw_updated_ts timestamp_ntz")
    source = spark.createDataFrame([("f1", None), ("f2", 5)], "id string, delay int")
    merged = {r.id: r for r in merge_upsert(target, source, ["id"], "k", ["id"], RUN, cols).collect()}
    assert merged["f1"].delay is None and merged["f1"].k == 7
    assert merged["f1"].dw_created_ts == ts("2024-01-01 00:00:00") and merged["f1"].dw_updated_ts == RUN
    assert merged["f1"][ACTION] == "UPDATE" and merged["f2"][ACTION] == "INSERT" and merged["f2"].k == 8


def test_schedule_key_fallback_match(spark):
    schema = GOLD["fact_flight_operations"].schema
    base = {c: None for c in schema.names}
    t_row = {**base, "flight_key": 1, "flight_id": "a", "date_key": 20240101, "origin_airport_key": 1,
             "destination_airport_key": 2, "scheduled_departure_ts": ts("2024-01-01 10:00:00"),
             "dw_created_ts": ts("2024-01-01 00:00:00"), "dw_updated_ts": ts("2024-01-01 00:00:00"),
             "cancelled_flag": False, "diverted_flag": False}
    t2 = {**t_row, "flight_key": 2, "flight_id": "b", "schedule_id": None, "origin_airport_key": 5}
    target = spark.createDataFrame([tuple(t_row[c] for c in schema.names), tuple(t2[c] for c in schema.names)],
                                   schema)
    s1 = {**t_row, "delay_minutes": 9}            # no schedule id, no airline: matches target row 1
    s2 = {**t2, "schedule_id": "S9"}              # has a schedule id: never matches a row without one
    source = spark.createDataFrame([tuple(s[c] for c in schema.names) for s in (s1, s2)], schema)
    out = G.merge_flights(target, source.drop("flight_key", "dw_created_ts", "dw_updated_ts"), RUN, "schedule")
    rows = sorted(out.collect(), key=lambda r: r.flight_key)
    assert [(r.flight_key, r.schedule_id, r.delay_minutes, r[ACTION]) for r in rows] == [
        (1, None, 9, "UPDATE"), (2, None, None, "KEEP"), (3, "S9", None, "INSERT")]


def flight_rows(spark, *rows: dict):
    """Flights without a schedule id that share all fallback values unless given otherwise."""
    schema = GOLD["fact_flight_operations"].schema
    base = {"date_key": 20240101, "origin_airport_key": 1, "destination_airport_key": 2, "cancelled_flag": False,
            "diverted_flag": False, "scheduled_departure_ts": ts("2024-01-01 10:00:00"),
            "dw_created_ts": ts("2024-01-01 00:00:00"), "dw_updated_ts": ts("2024-01-01 00:00:00")}
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in schema.names) for r in rows], schema)


def test_schedule_key_fallback_prefers_the_same_flight(spark):
    target = flight_rows(spark, {"flight_key": 1, "flight_id": "a"}, {"flight_key": 2, "flight_id": "b"})

    def merge(*rows: dict) -> dict:
        source = flight_rows(spark, *rows).drop("flight_key", "dw_created_ts", "dw_updated_ts")
        merged = G.merge_flights(target, source, RUN, "schedule").collect()
        return {r.flight_id: (r.flight_key, r.delay_minutes) for r in merged}

    assert merge({"flight_id": "b", "delay_minutes": 7}) == {"a": (1, None), "b": (2, 7)}
    assert merge({"flight_id": "b"}, {"flight_id": "c", "delay_minutes": 3}) == {"b": (2, None), "c": (1, 3)}
    with pytest.raises(G.AmbiguousFlightError):
        merge({"flight_id": "c"})


def test_flights_with_a_schedule_id_never_meet_in_one_task(spark):
    target = flight_rows(spark, {"flight_key": 1, "flight_id": "a"})
    numbered = spark.range(0, 4000, 1, 8).select(F.concat(F.lit("S"), "id").alias("schedule_id"))
    source = flight_rows(spark, {"flight_id": "b"}).unionByName(numbered, allowMissingColumns=True)
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        paired = G._pair_fallback_rows(G._schedule_match_columns(source), G._schedule_match_columns(target))
        tasks = [r.task for r in paired.select("_m_flight", F.spark_partition_id().alias("task")).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 4001 and max(map(tasks.count, set(tasks))) < 1000


def test_combined_sources_are_listed_once(spark):
    df = spark.createDataFrame([("SCHEDULE+OOOOI+FR24",), ("SCHEDULE+FR24+OOOOI",), ("MRO",), (None,)], "s string")
    assert df.agg(concat_sources(F.col("s"))).first()[0] == "FR24+MRO+OOOOI+SCHEDULE"


def test_append_ignores_resent_events(spark):
    target = spark.createDataFrame([("e1",)], "event_id string")
    source = spark.createDataFrame([("e1",), ("e2",)], "event_id string")
    assert [r.event_id for r in append_new(target, source, ["event_id"]).collect()] == ["e2"]


def _flight(spark, rows):
    schema = ("route_id string, flight_date date, delay_minutes int, cancelled_flag boolean, dq_valid_flag boolean, "
              "source_system string, carrier_code string")
    return spark.createDataFrame(rows, schema)


def test_route_counts_and_on_time(spark):
    d = D(2024, 1, 5)
    flights = _flight(spark, [("A-B", d, 15, False, True, "S", "AA"), ("A-B", d, 16, False, True, "S", "AA"),
                              ("A-B", d, -5, False, True, "S", "AA"), ("A-B", d, None, True, True, "S", "AA")])
    dim_date = build_calendar(spark.createDataFrame([(d, d)], "start date, end date"))
    dim_route = spark.createDataFrame([(1, "A-B")], "route_key int, route_id string")
    r = G.route_performance_rows(flights, dim_date, dim_route, RUN).first()
    assert (r.flight_count, r.delay_count, r.cancel_count, r.avg_delay_minutes, r.otp_percentage, r.route_key) == (
        4, 1, 1, Decimal("8.67"), Decimal("75.00"), 1)
    m = R.airline_on_time_monthly(flights.withColumn("flight_date", F.lit(d))).first()
    assert (m.otp_percentage, m.otp_strict) == (Decimal("75.00"), Decimal("50.00"))


def test_hour_budget_with_ground_and_maintenance(spark):
    flights = spark.createDataFrame([
        ("N1", D(2024, 1, 5), ts("2024-01-05 08:00:00"), ts("2024-01-05 10:00:00"), Decimal("2.00"), 0, "S1"),
        ("N1", D(2024, 1, 5), ts("2024-01-05 13:00:00"), ts("2024-01-05 15:00:00"), Decimal("2.00"), 0, "S2")],
        "tail_number string, flight_date date, actual_departure_ts timestamp_ntz, actual_arrival_ts timestamp_ntz, "
        "block_hours decimal(6,2), delay_minutes int, schedule_id string").withColumns(
        {"dq_valid_flag": F.lit(True), "source_system": F.lit("SCHEDULE")})
    maint = spark.createDataFrame([
        ("N1", ts("2024-01-05 11:00:00"), ts("2024-01-05 12:00:00"), Decimal("1.00")),
        ("N2", ts("2024-01-07 00:00:00"), ts("2024-01-08 06:00:00"), Decimal("30.00"))],
        "tail_number string, maintenance_start_ts timestamp_ntz, maintenance_end_ts timestamp_ntz, "
        "downtime_hours decimal(10,2)").withColumns(
        {"dq_valid_flag": F.lit(True), "total_labor_hours": F.lit(None).cast("decimal(10,2)"),
         "parts_count": F.lit(0), "discrepancy_count": F.lit(0)})
    dim = spark.createDataFrame([], GOLD["dim_aircraft"].schema)
    rows = {r.tail_number: r for r in G.utilization_rows(flights, maint, dim, RUN).collect()}
    n1, n2 = rows["N1"], rows["N2"]
    assert (n1.utilization_hours, n1.maintenance_hours, n1.ground_hours, n1.available_hours) == (
        Decimal("4.00"), Decimal("1.00"), Decimal("2.00"), Decimal("17.00"))
    assert (n2.flight_count, n2.available_hours) == (0, Decimal("-6.00"))
    util = G.utilization_rows(flights, maint, dim, RUN)
    bad = Q.check_hour_budget(util, ["utilization_hours", "maintenance_hours", "ground_hours",
                                     "available_hours"]).collect()
    assert [(r.tail_number, r.reason) for r in bad] == [("N2", "NEGATIVE")]


def test_work_order_rollup_without_fan_out(spark, scratch_dir):
    feeds = write_feeds(spark, scratch_dir, {
        "mro_work_orders": [dict(work_order_id="W1", tail_number=" n-1 ", wo_type_cd="LINE",
                                 open_ts="2024-01-05 08:00:00", close_ts="2024-01-05 20:00:00", station_code="aaa ",
                                 received_at=ts("2024-01-06 00:00:00"))],
        "mro_lines": [dict(work_order_id="W1", line_type="LABOR", line_id=1, technician_id="T1", labor_hours="3"),
                      dict(work_order_id="W1", line_type="LABOR", line_id=2, technician_id="T1", labor_hours="3"),
                      dict(work_order_id="W1", line_type="LABOR", line_id=3, technician_id="T2", labor_hours="5"),
                      dict(work_order_id="W1", line_type="PART", line_id=4, detail="PN-1"),
                      dict(work_order_id="W1", line_type="PART", line_id=5, detail="PN-2"),
                      dict(work_order_id="W9", line_type="PART", line_id=6, detail="no header")],
    })
    rows = S.slv_aircraft_maintenance(feeds, RUN).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.total_labor_hours, r.primary_technician_id, r.parts_count, r.discrepancy_count, r.downtime_hours,
            r.tail_number, r.station_code) == (Decimal("11.00"), "T1", 2, 0, Decimal("12.00"), "N1", "AAA")


def _master_rows():
    return {
        "airline_master": [dict(iata_code="AA", icao_code="AAL", airline_name="Alpha", carrier_type_code="PAX",
                                operating_status="ACTIVE", source_system="MDM", extracted_at=ts("2023-12-01 00:00:00")),
                           dict(iata_code=None, icao_code="BAW", airline_name="Beta", carrier_type_code="cgo",
                                operating_status=None, source_system="MDM", extracted_at=ts("2023-12-01 00:00:00"))],
        "airport_master": [dict(iata_code="XAA", icao_code="XXAA", lat="10.5", lon="20.5", source_system="MDM"),
                           dict(iata_code="xbb ", icao_code="XXBB", lat="91", lon="0", source_system="MDM")],
        "route_master": [dict(origin="XAA", destination="XBB", distance_miles="500", source_system="MDM")],
    }


def test_master_standardisation(spark, scratch_dir):
    feeds = write_feeds(spark, scratch_dir, _master_rows())
    airlines = {r.airline_code: r for r in S.slv_airline(feeds, RUN).collect()}
    assert set(airlines) == {"AA", "BAW"} and airlines["BAW"].carrier_type == "CARGO"
    airports = {r.airport_code: r for r in S.slv_airport(feeds, RUN).collect()}
    assert airports["XBB"].latitude == Decimal("91.000000") and airports["XBB"].dq_valid_flag is False
    tail = spark.range(1).select(X.normalize_identifier(F.lit(" g-abcd ")).alias("t")).first().t
    assert tail == "GABCD"


def test_flight_consolidation_precedence(spark, scratch_dir):
    rows = _master_rows()
    rows["flight_schedule"] = [dict(schedule_id="S1", carrier_code="aa ", flight_number="0012", tail_number="n-1",
                                    origin="XAA", destination="XBB", scheduled_departure="2024-01-05T10:00:00Z",
                                    scheduled_arrival="2024-01-05 12:30", cancelled="N", diverted=None,
                                    received_at=ts("2023-12-20 00:00:00")),
                               dict(schedule_id="S2", carrier_code="AA", flight_number="13", tail_number="N1",
                                    origin="XAA", destination="XBB", scheduled_departure="2024-01-05T14:00:00Z",
                                    scheduled_arrival="2024-01-05T16:00:00Z", cancelled="N", diverted="N",
                                    received_at=ts("2023-12-20 00:00:00"))]
    rows["ooooi_feed"] = [dict(message_id=f"M{i}", carrier_code="AA", flight_number="12", flight_date="2024-01-05",
                               milestone=m, event_ts=t, received_at=ts("2024-01-05 13:00:00"))
                          for i, (m, t) in enumerate([("OUT", "2024-01-05T10:20:00Z"), ("OFF", "2024-01-05T10:35:00Z"),
                                                      ("on", "2024-01-05T12:10:00Z"), ("IN", "2024-01-05T12:20:00Z"),
                                                      ("OUT", "2024-01-05T10:25:00Z")])]
    rows["tracking_feed"] = [
        dict(provider="FLIGHTAWARE", callsign="AAL13", tail_number="N1", flight_date="2024-01-05",
             departure="2024-01-05 14:05:00", arrival=None, taxi_out="12", received_at=ts("2024-01-05 17:00:00")),
        dict(provider="FR24", callsign=None, tail_number="N-1", flight_date="2024-01-05",
             departure="2024-01-05 14:06:00", arrival="2024-01-05 16:01:00", taxi_in="7",
             received_at=ts("2024-01-05 17:00:00"))]
    feeds = write_feeds(spark, scratch_dir, rows)
    airlines, airports = S.slv_airline(feeds, RUN), S.slv_airport(feeds, RUN)
    routes = S.slv_route(feeds, airports, RUN)
    out = {r.schedule_id: r for r in S.slv_flight_operations(feeds, airlines, airports, routes, RUN).collect()}
    s1, s2 = out["S1"], out["S2"]
    assert (s1.flight_number, s1.delay_minutes, s1.taxi_out_minutes, s1.taxi_in_minutes, s1.block_hours,
            s1.actual_departure_source) == ("12", 20, 15, 10, Decimal("2.00"), "OOOOI")
    assert s1.flight_id == md5_hex("AA|12|2024-01-05")
    # FR24 resolves by tail (no callsign) only when exactly one leg has that tail on that day; here N1 flies two
    # legs, so only the FLIGHTAWARE report (by callsign) ties to S2.
    assert (s2.actual_departure_source, s2.actual_arrival_source, s2.taxi_out_minutes) == ("FLIGHTAWARE", None, 12)


def md5_hex(text: str) -> str:
    import hashlib

    return hashlib.md5(text.encode()).hexdigest()


def test_calendar_fiscal_and_weekend(spark):
    cal = build_calendar(spark.createDataFrame([(D(2024, 3, 31), D(2024, 4, 1))], "start date, end date"))
    rows = {r.date_key: r for r in cal.collect()}
    a, b = rows[20240331], rows[20240401]
    assert (a.fiscal_year, a.fiscal_quarter, a.week, a.is_weekend_flag) == (2023, 4, 13, True)
    assert (b.fiscal_year, b.fiscal_quarter, b.week, b.business_day_flag) == (2024, 1, 14, True)


def test_assert_not_null_message(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "c int")
    assert Q.assert_not_null(df, "t", ["c"]).first().result == "FAIL: 2 NULL(s) found in t.c"


@pytest.mark.parametrize("num,den", [(26, 3), (-26, 3), (1, 8), (-1, 8), (5, 1000), (2, 3), (0, 7)])
def test_half_up_division_is_exact(spark, num, den):
    got = spark.range(1).select(X.half_up_div(F.lit(num), F.lit(den)).alias("v")).first().v
    exact = (Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert got == exact


def test_overlapping_work_orders_pairs(spark):
    df = spark.createDataFrame([
        ("N1", "W1", ts("2024-01-01 00:00:00"), ts("2024-01-03 00:00:00")),
        ("N1", "W2", ts("2024-01-02 12:00:00"), ts("2024-01-02 18:00:00")),
        ("N1", "W3", ts("2024-01-03 00:00:00"), ts("2024-01-03 05:00:00")),
        ("N2", "W4", ts("2024-01-01 00:00:00"), ts("2024-01-05 00:00:00"))],
        "t string, id string, s timestamp_ntz, e timestamp_ntz")
    pairs = sorted((r.first_id, r.second_id, r.overlap_hours) for r in
                   Q.overlapping_intervals(df, "t", "id", "s", "e").collect())
    assert pairs == [("W1", "W2", Decimal("6.00"))]


def test_contract_violations_count_rules(spark):
    from aerostar.contracts import SILVER

    c = SILVER["slv_event_type"]
    df = spark.createDataFrame([("X", None, "d" * 1001)], "event_type_code string, event_type_name string, "
                                                         "description string")
    got = {(r.column_name, r.rule): r.violations for r in Q.contract_violations(df, c).collect()}
    observed, counts = Q.observe_contract(df, c)
    observed.write.format("noop").mode("overwrite").save()
    assert {(r.column_name, r.rule): r.violations for r in counts().collect()} == got
    assert got[("event_type_name", "NOT_NULL")] == 1 and got[("description", "LENGTH")] == 1
    assert got[("event_type_code", "LENGTH")] == 0


def test_empty_types_are_declared(spark):
    assert isinstance(GOLD["fact_flight_operations"].schema["flight_key"].dataType, T.LongType)


def test_ground_gap_across_midnight_under_maintenance(spark):
    # Both legs belong to 5 January; the second departs after midnight. The work order covers one of the two hours.
    flights = spark.createDataFrame([
        ("N1", D(2024, 1, 5), ts("2024-01-05 21:00:00"), ts("2024-01-05 23:00:00"), Decimal("2.00"), 0, "S1"),
        ("N1", D(2024, 1, 5), ts("2024-01-06 01:00:00"), ts("2024-01-06 02:00:00"), Decimal("1.00"), 0, "S2")],
        "tail_number string, flight_date date, actual_departure_ts timestamp_ntz, actual_arrival_ts timestamp_ntz, "
        "block_hours decimal(6,2), delay_minutes int, schedule_id string").withColumns(
        {"dq_valid_flag": F.lit(True), "source_system": F.lit("SCHEDULE")})
    maint = spark.createDataFrame([
        ("N1", ts("2024-01-05 23:30:00"), ts("2024-01-06 00:00:00"), Decimal("0.50")),
        ("N1", ts("2024-01-05 23:45:00"), ts("2024-01-06 00:30:00"), Decimal("0.75"))],
        "tail_number string, maintenance_start_ts timestamp_ntz, maintenance_end_ts timestamp_ntz, "
        "downtime_hours decimal(10,2)").withColumns(
        {"dq_valid_flag": F.lit(True), "total_labor_hours": F.lit(None).cast("decimal(10,2)"),
         "parts_count": F.lit(0), "discrepancy_count": F.lit(0)})
    rows = G.ground_hours(flights, maint).collect()
    assert [(r.tail_number, r.flight_date, r.ground_hours) for r in rows] == [("N1", D(2024, 1, 5), Decimal("1.00"))]


def test_plain_times_and_dates_parse_like_their_layouts(spark):
    # Odd and impossible values are made up for the test.
    texts = ["2024-02-29T23:59:59Z", "2024-02-30T10:00:00Z", "2024-01-05T24:00:00Z", "2024-01-05t10:20:30z", "0001-01-01T00:00:00Z",
             "2024-01-05 10:20", "2024-01-05 10:20:30", " 2024-01-05 ", "2024-01-05\n", "2023-02-29", "0001-01-01", "01/31/2024", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    layouts = F.coalesce(*[F.try_to_timestamp(F.trim("s"), F.lit(f)).cast("timestamp_ntz") for f in (X.ISO_UTC, X.SPACE_MINUTES)])
    days = F.coalesce(*[F.try_to_date(F.trim("s"), f) for f in (X.ISO_DATE, X.US_DATE)])
    rows = df.select("s", X.parse_timestamp("s", X.ISO_UTC, X.SPACE_MINUTES).alias("t"), layouts.alias("by_layout"),
                     X.parse_date("s", X.ISO_DATE, X.US_DATE).alias("d"), days.alias("day_by_layout")).collect()
    assert [r.t for r in rows] == [r.by_layout for r in rows] and [r.d for r in rows] == [r.day_by_layout for r in rows]
    assert {r.s for r in rows if r.t} == {texts[0], texts[3], texts[4], texts[5]} and {r.s for r in rows if r.d} == {texts[7], texts[10], texts[11]}


def test_hours_round_half_up_without_wide_decimals(spark):
    seconds = [0, 17, 18, 54, -17, -18, 3600, 5418, -5418, None]
    start = F.lit("2024-01-05 10:00:00").cast("timestamp_ntz")
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint").select(
        "s", start.alias("a"), (start + F.make_dt_interval(secs=F.col("s"))).alias("b"))
    got = df.select(X.hours_between("a", "b", 6).alias("h"), X.half_up_div("s", F.lit(3600), 2, 6).alias("exact")).collect()
    assert [r.h for r in got] == [r.exact for r in got] and got[2].h == Decimal("0.01") and got[5].h == Decimal("-0.01")
    plan = df.select(X.hours_between("a", "b", 6))._jdf.queryExecution().optimizedPlan().toString()
    assert "decimal(30,0)" not in plan and "decimal(36,10)" not in plan


def test_flight_dedup_moves_only_what_the_fact_needs(spark, monkeypatch):
    class Seen(Exception):
        pass

    def dedup(source, mode):
        raise Seen(*source.columns)

    from aerostar.contracts import SILVER

    monkeypatch.setattr(G, "dedup_flights", dedup)
    with pytest.raises(Seen) as seen:
        G.flight_fact_source(spark.createDataFrame([], SILVER["slv_flight_operations"].schema), {}, check_dates=False)
    assert {"flight_id", "schedule_id", "updated_ts", "route_id"} <= set(seen.value.args)
    assert not {"flight_number", "actual_departure_source", "created_ts", "dq_reject_reason"} & set(seen.value.args)
