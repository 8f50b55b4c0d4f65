"""The warehouse: Silver and Gold tables in one store, loaded in dependency order with audit and gating.

A :class:`Warehouse` builds each table on first use, writes it, and hands out a DataFrame that reads the written
table, so every downstream plan starts from stored Parquet instead of re-running the upstream lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.contracts import GOLD, SILVER
from aerostar.operators.checks import changed_days, observe_contract
from aerostar.functions import expressions as X
from aerostar.operators.dimensions import build_calendar, scd1_merge, scd2_merge
from aerostar.operators.merge import ACTION, max_key, observed_counts
from aerostar.plans import gold as G
from aerostar.plans import silver as S
from aerostar.session import new_run_folder, run_together
from aerostar.sources.audit import audited_load, read_audit
from aerostar.sources.feeds import Feeds
from aerostar.sources.store import TableStore, empty_table

DEFAULT_RUN_TS = dt.datetime(2024, 4, 1, 2, 0, 0)
SECOND_RUN_TS = dt.datetime(2024, 4, 2, 2, 0, 0)
DEFAULT_CUTOFF = dt.datetime(2024, 2, 15, 0, 0, 0)
AUDIT_TABLE = "etl_audit_log"
FLIGHT_FACT = "fact_flight_operations"
RETENTION = "flight_retention"
APPLIED_EXTRACTS = "dim_aircraft_extracts"
FISCAL_START_MONTH = 4

SCD1_DIMS = {
    # name: (natural key, surrogate key, key order column)
    "dim_airline": ("airline_code", "airline_key", "airline_code"),
    "dim_airport": ("airport_code", "airport_key", "airport_code"),
    "dim_route": ("route_id", "route_key", "route_id"),
    "dim_event_type": ("event_type_code", "event_type_key", "event_type_code"),
    "dim_customer": ("customer_id", "customer_key", "_order"),
    "dim_data_product": ("product_code", "product_key", "_order"),
}


def month_of(date_key: str | Column = "date_key") -> Column:
    """The month of a date key, as a number like 202401; it names the slice of a fact that holds the row."""
    return F.floor((F.col(date_key) if isinstance(date_key, str) else date_key) / 100).cast("int")


def months_of(rows: DataFrame) -> set[str]:
    """The slices that hold the months of ``rows``; one short row per month comes back."""
    months = [r[0] for r in rows.select(month_of()).distinct().collect()]
    return {f"month={'__HIVE_DEFAULT_PARTITION__' if m is None else m}" for m in months}


#: Cleaned tables that others look up, and those that in turn need them; the rest can be built in any order after these.
SILVER_FIRST = (("slv_airline", "slv_airport", "slv_event_type"), ("slv_route",))


class Warehouse:
    """Silver and Gold tables of one warehouse under ``root``, built from ``feeds`` at ``run_ts``."""

    def __init__(self, spark: SparkSession, feeds: Feeds, root: str, run_ts=DEFAULT_RUN_TS):
        self.spark = spark
        self.feeds = feeds
        self.store = TableStore(spark, root)
        self.run_ts = run_ts

    @classmethod
    def fresh(cls, spark: SparkSession, sf_dir: str, label: str = "warehouse", **kw) -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared root."""
        return cls(spark, Feeds(spark, sf_dir), new_run_folder(spark, label), **kw)

    def with_feeds(self, feeds: Feeds, run_ts=None, label: str = "batch") -> "Warehouse":
        """A warehouse over other feeds (e.g. an arrival cut) sharing nothing with this one."""
        return Warehouse(self.spark, feeds, new_run_folder(self.spark, label), run_ts or self.run_ts)

    # -- generic helpers ----------------------------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def _ensure(self, name: str, build: Callable[[], None]) -> DataFrame:
        if not self.store.exists(name):
            build()
        return self.store.read(name)

    def _write_merge(self, name: str, merged: DataFrame, key_col: str, before_commit=None, partition_by=(),
                     slice_name: str = "all", by: str | None = None, replaced=()) -> tuple[int, int]:
        """Publish merged rows as one slice, or with ``by`` as a slice per value of that column; returns the rows inserted and
        updated. The highest key is kept with the table, so no load has to look for it."""
        observed, obs = observed_counts(merged, f"{name}_merge", key_col)

        def keep_key(path: str) -> None:
            if before_commit is not None:
                before_commit(path)
            if obs.get.get("last_key") is not None:
                self.store.keep_last_key(name, int(obs.get["last_key"]))

        if by:
            self.store.write_slices(name, observed.drop(ACTION), by, replaced, keep_key)
        else:
            self.store.write(name, observed.drop(ACTION), slice_name, partition_by, keep_key)
        counts = obs.get
        return int(counts.get("rows_inserted") or 0), int(counts.get("rows_updated") or 0)

    def last_key(self, name: str, key_col: str) -> int:
        """The highest surrogate key given out for a table. Only a table that was copied here is searched for it."""
        return self.store.last_key(name) or max_key(self.store.read(name), key_col) if self.store.exists(name) else 0

    def _staged(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows written once, so that a merge that reads them several times does not repeat their lookups."""
        self.store.write(f"{name}_staged", rows)
        return self.store.read(f"{name}_staged")

    def gold_or_empty(self, name: str) -> DataFrame:
        return self.store.read(name, GOLD[name].schema)

    # -- Silver -------------------------------------------------------------------------------------------------
    def silver(self, name: str) -> DataFrame:
        return self._ensure(name, lambda: self._build_silver(name))

    def quarantine(self, name: str) -> DataFrame:
        self.silver(name)
        return self.store.read(f"{name}_quarantine")

    def _build_silver(self, name: str) -> None:
        f, ts = self.feeds, self.run_ts
        if name == "slv_airline":
            df = S.slv_airline(f, ts)
        elif name == "slv_airport":
            df = S.slv_airport(f, ts)
        elif name == "slv_route":
            df = S.slv_route(f, self.silver("slv_airport"), ts)
        elif name == "slv_event_type":
            df = S.slv_event_type(f, ts)
        elif name == "slv_aircraft":
            df = S.slv_aircraft(f, self.silver("slv_airline"), ts)
        elif name == "slv_customer":
            df = S.slv_customer(f, ts)
        elif name == "slv_data_product":
            df = S.slv_data_product(f, ts)
        elif name == "slv_subscription":
            df = S.slv_subscription(f, ts)
        elif name == "slv_flight_operations":
            df = S.slv_flight_operations(f, self.silver("slv_airline"), self.silver("slv_airport"),
                                         self.silver("slv_route"), ts)
        elif name == "slv_aircraft_maintenance":
            df = S.slv_aircraft_maintenance(f, ts)
        elif name == "slv_flight_events":
            df, q = S.slv_flight_events(f, self.silver("slv_event_type"), ts)
            self.store.write(f"{name}_quarantine", q)
        elif name == "slv_flight_history":
            df, q = S.slv_flight_history(f, ts)
            self.store.write(f"{name}_quarantine", q)
        else:
            raise KeyError(name)
        df, violations = observe_contract(df, SILVER[name])
        if name == "slv_flight_history":  # a few large files a year
            df = df.repartitionByRange("year", "history_id")
        self.store.write(name, df, partition_by=["year"] if name == "slv_flight_history" else ())
        self.store.write("contract_violations", violations(), slice_name=name)

    def snapshot_dates(self) -> list:
        """Registry extract dates, ascending (one small distinct list)."""
        rows = self.feeds("aircraft_registry").select("snapshot_date").distinct().orderBy("snapshot_date").collect()
        return [r["snapshot_date"] for r in rows]

    # -- dimensions -----------------------------------------------------------------------------------------------
    def dim(self, name: str) -> DataFrame:
        if name == "dim_date":
            return self._ensure(name, self.load_dim_date)
        if name == "dim_aircraft":
            return self._ensure(name, self.load_dim_aircraft)
        return self._ensure(name, lambda: self.load_scd1(name))

    def load_dim_date(self) -> None:
        """Whole years from the earliest archive or scheduled date to the latest, read straight from the feeds."""
        dep = X.parse_timestamp("scheduled_departure", X.ISO_UTC, X.SPACE_MINUTES)
        dates = [self.feeds("flight_schedule").select(F.to_date(dep).alias("d")),
                 self.feeds("flight_history_archive").select(
                     X.parse_date("flight_date", X.ISO_DATE, X.US_DATE).alias("d"))]
        span = G.calendar_span(*[d.where(F.col("d").isNotNull()) for d in dates])
        self.store.write("dim_date", build_calendar(span, FISCAL_START_MONTH, self.feeds("holidays")))

    def scd1_source(self, name: str) -> DataFrame:
        if name == "dim_airline":
            return G.dim_airline_source(self.silver("slv_airline"))
        if name == "dim_airport":
            return G.dim_airport_source(self.silver("slv_airport"))
        if name == "dim_route":
            return G.dim_route_source(self.silver("slv_route"), self.dim("dim_airport"))
        if name == "dim_event_type":
            return G.dim_event_type_source(self.silver("slv_event_type"))
        if name == "dim_customer":
            return G.dim_customer_source(self.silver("slv_customer"))
        if name == "dim_data_product":
            return G.dim_product_source(self.silver("slv_data_product"))
        raise KeyError(name)

    def load_scd1(self, name: str, source: DataFrame | None = None, run_ts=None) -> tuple[int, int]:
        """Merge the dimension's source into the stored dimension (empty at first) and publish a new version."""
        natural, key, order = SCD1_DIMS[name]
        src = source if source is not None else self.scd1_source(name)
        target = self.gold_or_empty(name)
        cols = GOLD[name].names
        if order == "_order":
            target = target.withColumn("_order", F.col(natural).cast("bigint"))
            merged = scd1_merge(target, src, natural, key, run_ts or self.run_ts, cols + ["_order"], ["_order"],
                                self.last_key(name, key))
            merged = merged.drop("_order")
        else:
            merged = scd1_merge(target, src, natural, key, run_ts or self.run_ts, cols, [order],
                                self.last_key(name, key))
        return self._write_merge(name, merged, key)

    def aircraft_source(self, snapshot_date) -> DataFrame:
        slv = S.slv_aircraft(self.feeds, self.silver("slv_airline"), self.run_ts, snapshot_date)
        return G.dim_aircraft_source(slv, self.dim("dim_airline"))

    def merge_aircraft_snapshot(self, snapshot_date, run_ts=None) -> tuple[int, int]:
        """One Type 2 merge of one registry extract into the stored aircraft dimension."""
        target = self.gold_or_empty("dim_aircraft")
        merged = scd2_merge(target, self.aircraft_source(snapshot_date), "tail_number", ["operator_airline_code"],
                            G.AIRCRAFT_ATTRS, snapshot_date, run_ts or self.run_ts, "aircraft_key",
                            GOLD["dim_aircraft"].names)
        counts = self._write_merge("dim_aircraft", merged, "aircraft_key")
        self.store.append(APPLIED_EXTRACTS, self.spark.createDataFrame([(snapshot_date,)], "snapshot_date date"))
        return counts

    def pending_snapshot_dates(self) -> list:
        """Registry extracts that the aircraft dimension has not seen yet, ascending."""
        applied = self.store.read(APPLIED_EXTRACTS, T.StructType([T.StructField("snapshot_date", T.DateType())]))
        done = {r["snapshot_date"] for r in applied.collect()}  # one row per monthly extract
        return [d for d in self.snapshot_dates() if d not in done]

    def load_dim_aircraft(self, snapshots=None) -> None:
        """Replay registry extracts in date order, one merge each."""
        for snap in snapshots if snapshots is not None else self.snapshot_dates():
            self.merge_aircraft_snapshot(snap)

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.dim(n) for n in ("dim_date", "dim_airline", "dim_airport", "dim_route", "dim_aircraft")}

    # -- flight fact -----------------------------------------------------------------------------------------------
    def load_flights(self, policy: str = "filter", mode: str = "flight_id", target: str = FLIGHT_FACT,
                     audit_table: str = AUDIT_TABLE, run_ts=None, slv_flights: DataFrame | None = None,
                     dims: dict[str, DataFrame] | None = None, before_commit=None) -> tuple[int, int]:
        """Audited load of the flight fact: gate, dedup, six lookups, upsert, publish; returns (inserted, updated).

        The fact has a slice per month. A flight id never leaves its month, so only the months of the source are read and
        written. A schedule id can, so that mode compares all months. Flights past retention are left out."""
        run_ts = run_ts or self.run_ts
        slv = slv_flights if slv_flights is not None else self.silver("slv_flight_operations")
        dims = dims or self.dims()

        def load() -> tuple[int, int]:
            src = self._staged(target, G.flight_fact_source(self._retained(slv), dims, policy, mode))
            slices = sorted(self.store.committed_slices(target))
            if mode == "flight_id":
                slices = [s for s in slices if s in months_of(src)]
            stored = self.store.read(target, GOLD[FLIGHT_FACT].schema, slices)
            merged = G.merge_flights(stored, src, run_ts, mode, self.last_key(target, "flight_key"))
            return self._write_merge(target, merged.withColumn("month", month_of()), "flight_key", before_commit,
                                     by="month", replaced=slices)

        return audited_load(self.store, audit_table, target, "load_fact_flight_operations", load)

    def _retained(self, slv_flights: DataFrame) -> DataFrame:
        """Flights dated on or after the latest retention date that a purge has set."""
        if not self.store.exists(RETENTION):
            return slv_flights
        since = self.store.read(RETENTION).agg(F.max("retained_from")).first()[0]
        return slv_flights.where(F.col("flight_date") >= F.lit(since))

    def flights(self) -> DataFrame:
        return self._ensure(FLIGHT_FACT, self.load_flights)

    def audit_log(self, audit_table: str = AUDIT_TABLE) -> DataFrame:
        return read_audit(self.store, audit_table)

    # -- other facts ------------------------------------------------------------------------------------------------
    def load_events(self, fact_flights: DataFrame | None = None, target: str = "fact_flight_events",
                    slv_events: DataFrame | None = None, run_ts=None) -> int:
        """Append events whose id is new to the event fact; returns the number appended (counted during the
        write)."""
        rows = G.event_fact_rows(slv_events if slv_events is not None else self.silver("slv_flight_events"),
                                 fact_flights if fact_flights is not None else self.flights(),
                                 self.dim("dim_event_type"))
        new = G.append_events(self.gold_or_empty(target), rows, run_ts or self.run_ts, self.last_key(target, "event_key"))
        observed, obs = observed_counts(new.withColumn(ACTION, F.lit("INSERT")), f"{target}_append", "event_key")

        def keep_key(path: str) -> None:
            self.store.keep_last_key(target, int(obs.get.get("last_key") or 0))

        self.store.append(target, observed.drop(ACTION), keep_key)
        return int(obs.get.get("rows_inserted") or 0)

    def events(self) -> DataFrame:
        return self._ensure("fact_flight_events", self.load_events)

    def load_route_performance(self, dates: Callable | None = None, flights: DataFrame | None = None,
                               run_ts=None, target: str = "fact_route_performance") -> None:
        """Build the daily route aggregate. With ``dates`` (a predicate on a date column) replace only those dates,
        from ``flights`` (e.g. a later, fuller Silver table). Other dates keep their rows, and other months their files."""
        flights = flights if flights is not None else self.silver("slv_flight_operations")
        run_ts = run_ts or self.run_ts
        if dates is None:
            self._write_days(target, G.route_performance_rows(flights, self.dim("dim_date"), self.dim("dim_route"), run_ts),
                             "route_perf_key")
            return
        fresh = G.route_performance_rows(flights.where(dates(F.col("flight_date"))), self.dim("dim_date"),
                                         self.dim("dim_route"), run_ts, self.last_key(target, "route_perf_key"))
        self._write_days(target, fresh, "route_perf_key", dates)

    def _write_days(self, target: str, fresh: DataFrame, key_col: str, dates: Callable | None = None) -> None:
        """Publish a daily fact by month: all of it, or only the months with days that ``dates`` chooses. Rows of these months'
        other days are written again as they are."""
        slices = sorted(self.store.committed_slices(target))
        if dates is not None:
            days = self.dim("dim_date").where(dates(F.col("date"))).select("date_key")
            slices = [s for s in slices if s in months_of(days)]
            kept = self.store.read(target, GOLD[target].schema, slices).where(~dates(X.date_from_key("date_key")))
            fresh = kept.unionByName(fresh)
        self._write_merge(target, fresh.withColumns({ACTION: F.lit("INSERT"), "month": month_of()}), key_col, by="month",
                          replaced=slices)

    def _restate(self, target: str, fresh: DataFrame, member: str, key_col: str) -> DataFrame:
        """Replace the published days of a daily fact that differ from ``fresh``, log them in ``restated_days`` and return this
        log. Days without a difference keep their rows, and months without one their files."""
        fresh = self._staged(target, fresh)
        values = [c for c in GOLD[target].names if c not in (
            key_col, member, "date_key", "source_system", "dw_created_ts", "dw_updated_ts")]
        log = changed_days(self.store.read(target, GOLD[target].schema), fresh, member, values)
        path = self.store.append("restated_days", log.select(F.lit(target).alias("table_name"), "*"))
        log = self.spark.read.parquet(path)
        days = [r.date_key for r in log.select("date_key").collect()]  # one short row per day
        if days:
            self._write_days(target, fresh.where(F.col("date_key").isin(days)), key_col, lambda d: X.date_key(d).isin(days))
        return log

    def restate_route_performance(self, flights: DataFrame | None = None, run_ts=None) -> DataFrame:
        """Bring the days of the route aggregate up to date with (later) Silver flights; returns what changed."""
        flights = flights if flights is not None else self.silver("slv_flight_operations")
        fresh = G.route_performance_rows(flights, self.dim("dim_date"), self.dim("dim_route"), run_ts or self.run_ts,
                                         self.last_key("fact_route_performance", "route_perf_key"))
        return self._restate("fact_route_performance", fresh, "route_id", "route_perf_key")

    def restate_utilization(self, flights: DataFrame | None = None, maint: DataFrame | None = None, run_ts=None) -> DataFrame:
        """Bring the days of the aircraft utilisation up to date with (later) Silver tables; returns what changed."""
        flights = flights if flights is not None else self.silver("slv_flight_operations")
        maint = maint if maint is not None else self.silver("slv_aircraft_maintenance")
        fresh = G.utilization_rows(flights, maint, self.dim("dim_aircraft"), run_ts or self.run_ts,
                                   self.last_key("fact_aircraft_utilization", "utilization_key"))
        return self._restate("fact_aircraft_utilization", fresh, "tail_number", "utilization_key")

    def route_performance(self) -> DataFrame:
        return self._ensure("fact_route_performance", self.load_route_performance)

    def load_utilization(self, dates: Callable | None = None, flights: DataFrame | None = None,
                         maint: DataFrame | None = None, run_ts=None,
                         target: str = "fact_aircraft_utilization") -> None:
        """Build the daily aircraft utilisation; with ``dates`` replace only those dates (see above)."""
        flights = flights if flights is not None else self.silver("slv_flight_operations")
        maint = maint if maint is not None else self.silver("slv_aircraft_maintenance")
        run_ts = run_ts or self.run_ts
        if dates is None:
            self._write_days(target, G.utilization_rows(flights, maint, self.dim("dim_aircraft"), run_ts),
                             "utilization_key")
            return
        fresh = G.utilization_rows(flights.where(dates(F.col("flight_date"))),
                                   maint.where(dates(F.to_date("maintenance_start_ts"))), self.dim("dim_aircraft"),
                                   run_ts, self.last_key(target, "utilization_key"), cover_maint=maint)
        self._write_days(target, fresh, "utilization_key", dates)

    def utilization(self) -> DataFrame:
        return self._ensure("fact_aircraft_utilization", self.load_utilization)

    def history_source(self) -> DataFrame:
        return G.history_source(self.silver("slv_flight_history"), self.dim("dim_airline"), self.dim("dim_route"),
                                self.flights())

    def load_history(self, target: str = "fact_flight_history") -> tuple[int, int]:
        merged = G.merge_history(self.gold_or_empty(target), self._staged(target, self.history_source()), self.run_ts,
                                 self.last_key(target, "history_key"))
        return self._write_merge(target, merged.repartitionByRange("year", "history_id"), "history_key", partition_by=["year"])

    def history(self) -> DataFrame:
        return self._ensure("fact_flight_history", self.load_history)

    def backfill_history(self, target: str = "fact_flight_history", source: DataFrame | None = None,
                         years=None) -> list[int]:
        """Load the archive fact one committed slice per year, oldest first, skipping years already committed.

        New rows of a year are keyed after the current maximum, ranked by (date_key, history_id) within the year, so
        the keys equal those of one load over all years. Returns the years loaded by this call.
        """
        staged_name = f"{target}_source"
        if not self.store.exists(staged_name):
            staged = source if source is not None else self.history_source()
            self.store.write(staged_name, staged, partition_by=["year"])
        src = self.store.read(staged_name)
        if years is None:
            years = [r["year"] for r in src.select("year").distinct().orderBy("year").collect()]
        schema = GOLD[target].schema
        done = self.store.committed_slices(target)
        start = self.last_key(target, "history_key")
        empty = empty_table(self.spark, schema)
        loaded = []
        for y in years:
            if f"year={y}" in done:
                continue
            merged = G.merge_history(empty, src.where(F.col("year") == y), self.run_ts, start_after=start)
            inserted, _ = self._write_merge(target, merged, "history_key", slice_name=f"year={y}")
            start += inserted
            loaded.append(y)
        return loaded

    def reload_history_year(self, year: int, source: DataFrame, run_ts=None,
                            target: str = "fact_flight_history") -> tuple[int, int]:
        """Merge one year of a backfilled archive again, e.g. after its source was corrected; returns (inserted, updated).

        Known rows keep their key and creation time, new ones are keyed after the whole table's maximum. Only the year's
        slice is read and written, so the stored files of all other years stay as they are.
        """
        slice_name, schema = f"year={year}", GOLD[target].schema
        stored = self.store.read(target, schema, slices=[slice_name])
        start = self.last_key(target, "history_key")
        src = self._staged(target, source.where(F.col("year") == year))
        merged = G.merge_history(stored, src, run_ts or self.run_ts, start_after=start)
        return self._write_merge(target, merged, "history_key", slice_name=slice_name)

    def purge_flights(self, before: dt.date) -> None:
        """Remove flights dated before ``before``. Events and archive rows stay and lose only their link to them.

        The date is kept first, so later loads leave such flights out even if the feeds still hold them. Links are cleared next and
        the flights removed last, so a purge that was stopped can simply be run again. Later months keep their files.
        """
        self.store.append(RETENTION, self.spark.createDataFrame([(before,)], "retained_from date"))
        flights = self.table(FLIGHT_FACT)
        aged = F.coalesce(F.col("date_key") < int(before.strftime("%Y%m%d")), F.lit(False))
        for name in ("fact_flight_events", "fact_flight_history"):
            for slice_name in self.store.committed_slices(name):
                rows = self.store.read(name, slices=[slice_name])
                self.store.write(name, G.unlink_flights(rows, flights.where(aged)), slice_name=slice_name)
        for slice_name in self.store.committed_slices(FLIGHT_FACT):
            if slice_name <= f"month={before:%Y%m}":
                rows = self.store.read(FLIGHT_FACT, slices=[slice_name])
                self.store.write(FLIGHT_FACT, rows.where(~aged), slice_name=slice_name)

    def load_subscriptions(self, target: str = "fact_product_subscriptions",
                           source: DataFrame | None = None) -> tuple[int, int]:
        src = source if source is not None else G.subscription_source(self.silver("slv_subscription"), self.dim("dim_customer"),
                                    self.dim("dim_data_product"))
        return self._write_merge(target, G.merge_subscriptions(
            self.gold_or_empty(target), self._staged(target, src), self.run_ts, self.last_key(target, "subscription_key")), "subscription_key")

    def subscriptions(self) -> DataFrame:
        return self._ensure("fact_product_subscriptions", self.load_subscriptions)

    def loaded(self, name: str) -> DataFrame:
        """A warehouse table by name, loading it first if needed."""
        ensure = {FLIGHT_FACT: self.flights, "fact_flight_events": self.events,
                  "fact_route_performance": self.route_performance, "fact_aircraft_utilization": self.utilization,
                  "fact_flight_history": self.history, "fact_product_subscriptions": self.subscriptions}
        if name in ensure:
            return ensure[name]()
        if name in SILVER:
            return self.silver(name)
        return self.dim(name)

    # -- nightly run ---------------------------------------------------------------------------------------------------
    def nightly(self, policy: str = "filter", audit_table: str = AUDIT_TABLE) -> DataFrame:
        """Every Silver table, then the dimensions, then the facts in dependency order; returns the audit log.

        Each run reads the feeds anew. Dimensions, flights, history and subscriptions are merged into what is stored and
        keep their keys, events are appended, and of the daily aggregates the days that changed are replaced. Of the aircraft
        registry only extracts that were not applied before are replayed. Tables that don't need each other are loaded side by side.
        """
        first = [name for names in SILVER_FIRST for name in names]
        for names in (*SILVER_FIRST, sorted(set(SILVER) - set(first), key=lambda n: n != "slv_flight_operations")):
            run_together(self.spark, *[partial(self._build_silver, name) for name in names])
        run_together(self.spark, self.load_dim_date, *[partial(self.load_scd1, name) for name in SCD1_DIMS if name != "dim_route"])
        run_together(self.spark, partial(self.load_scd1, "dim_route"), lambda: self.load_dim_aircraft(self.pending_snapshot_dates()))
        self.load_flights(policy=policy, audit_table=audit_table)

        def wrap(target: str, fn: Callable[[], object]) -> None:
            def run() -> tuple[int, int]:
                out = fn()
                if isinstance(out, tuple):
                    return out
                return (out, 0) if isinstance(out, int) else (self.store.read(target).count(), 0)
            audited_load(self.store, audit_table, target, f"load_{target}", run)

        daily = {"fact_route_performance": (self.load_route_performance, self.restate_route_performance),
                 "fact_aircraft_utilization": (self.load_utilization, self.restate_utilization)}
        loads = {"fact_flight_events": self.load_events, "fact_flight_history": self.load_history,
                 **{name: restate if self.store.exists(name) else load for name, (load, restate) in daily.items()},
                 "fact_product_subscriptions": self.load_subscriptions}
        run_together(self.spark, *[partial(wrap, name, load) for name, load in loads.items()])
        return self.audit_log(audit_table)
