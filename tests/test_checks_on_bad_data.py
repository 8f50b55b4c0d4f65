"""Every check reports a fault that was planted for it. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from aerostar.operators import checks as Q

D = dt.date


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_duplicate_and_orphan_keys(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("z", 4), ("z", 5)], "k string, n int")
    parent = spark.createDataFrame([("a",), ("b",)], "id string")
    assert rows(Q.check_unique(child, ["k", "n"], "child")) == [("child", "a|1", 2)]
    assert rows(Q.check_foreign_keys(child, "k", parent, "id", "child->parent")) == [("child->parent", 2, 1)]


def test_overlapping_gapped_and_doubly_current_versions(spark):
    dim = spark.createDataFrame([
        ("fine", D(2024, 1, 1), D(2024, 1, 31), False), ("fine", D(2024, 2, 1), None, True),
        ("overlap", D(2024, 1, 1), D(2024, 2, 1), False), ("overlap", D(2024, 2, 1), None, True),
        ("gap", D(2024, 1, 1), D(2024, 1, 15), False), ("gap", D(2024, 2, 1), None, True),
        ("two current", D(2024, 1, 1), D(2024, 1, 31), True), ("two current", D(2024, 2, 1), None, True),
    ], "tail string, effective_start_date date, effective_end_date date, is_current_flag boolean")
    assert rows(Q.check_scd2_integrity(dim, "tail")) == [("gap", 0, 1, 1), ("overlap", 1, 0, 1), ("two current", 0, 0, 2)]


def test_as_of_misses_name_their_reason(spark):
    dim = spark.createDataFrame([("t", D(2024, 1, 10), D(2024, 1, 20)), ("t", D(2024, 2, 1), None)],
                                "tail string, effective_start_date date, effective_end_date date")
    legs = spark.createDataFrame([("t", D(2024, 1, 1)), ("t", D(2024, 1, 15)), ("t", D(2024, 1, 25)),
                                  ("u", D(2024, 1, 15)), (None, D(2024, 1, 15))], "tail string, day date")
    assert rows(Q.check_as_of_coverage(legs, dim, "tail", "day")) == [
        ("t", D(2024, 1, 1), "BEFORE_FIRST_VERSION"), ("t", D(2024, 1, 25), "GAP"), ("u", D(2024, 1, 15), "UNKNOWN_TAIL")]


def test_hours_that_do_not_add_up_and_ties(spark):
    hours = spark.sql("select * from values (1, 20.00BD, 4.00BD), (2, 20.00BD, 5.00BD), (3, 25.00BD, -1.00BD) t(id, a, b)")
    assert [(r.id, r.reason) for r in Q.check_hour_budget(hours, ["a", "b"]).orderBy("id").collect()] == [
        (2, "TOTAL"), (3, "NEGATIVE")]
    versions = spark.createDataFrame([("x", 1, "a"), ("x", 2, "b"), ("x", 2, "c"), ("y", 1, "a"), ("y", 1, "a")],
                                     "k string, at int, v string")
    assert rows(Q.check_dedup_ties(versions, ["k"], "at")) == [("x", 2)]


def test_versions_of_a_table_are_compared(spark):
    before = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, key int")
    after = spark.createDataFrame([("b", 2), ("c", 9), ("d", 4), ("e", 5)], "id string, key int")
    assert rows(Q.compare_versions(before, after, ["id"], "key")) == [(3, 4, 2, 1, 1)]
    assert rows(Q.compare_versions(before, after, ["id"], None)) == [(3, 4, 2, 1, None)]
