"""Reference SQL (DuckDB dialect, raw feeds registered as views under their table names) for jobs whose result can
be stated directly over the raw feeds. The tests compare each job with its statement.

Rounding half up is written with integer division, ``sign(n) * ((2*|n| + d) // (2*d))``, so the statements and the
Spark jobs agree exactly and never round through doubles.
"""

# Trimmed upper-case code, empty as NULL.
_NORM = "nullif(upper(trim({c})), '')"
# Flight number without leading zeros ('0' stays '0').
_NUM = "CASE WHEN ltrim(trim({c}), '0') = '' AND trim({c}) <> '' THEN '0' ELSE ltrim(trim({c}), '0') END"


def _norm(c: str) -> str:
    return _NORM.format(c=c)


def _num(c: str) -> str:
    return _NUM.format(c=c)


def _half_up(num: str, den: str, scale: int = 2, precision: int = 10) -> str:
    f = 10 ** scale
    n = f"CAST(({num}) * {f} AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL ELSE CAST(CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d}))"
            f" AS DECIMAL(38,0)) / {f} AS DECIMAL({precision},{scale})) END")


def _reasons(*checks: tuple[str, str]) -> str:
    """``;``-joined labels of the checks that hold, NULL when none does (the Silver reject reason)."""
    parts = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{label}' END" for cond, label in checks)
    return f"nullif(concat_ws(';', {parts}), '')"


LATEST_SCHEDULE_LEGS_SQL = f"""
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY schedule_id) AS versions,
         row_number() OVER (PARTITION BY schedule_id ORDER BY received_at DESC NULLS LAST,
           scheduled_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST, cancelled DESC NULLS LAST,
           diverted DESC NULLS LAST, tail_number DESC NULLS LAST, carrier_code DESC NULLS LAST,
           flight_number DESC NULLS LAST, origin DESC NULLS LAST, destination DESC NULLS LAST) AS rn
  FROM flight_schedule),
typed AS (
  SELECT *, coalesce(try_strptime(trim(scheduled_departure), '%Y-%m-%dT%H:%M:%SZ'),
                     try_strptime(trim(scheduled_departure), '%Y-%m-%d %H:%M')) AS dep
  FROM ranked WHERE rn = 1)
SELECT schedule_id, {_norm('carrier_code')} AS carrier_code, {_num('flight_number')} AS flight_number,
       nullif(upper(replace(trim(tail_number), '-', '')), '') AS tail_number,
       {_norm('origin')} AS origin, {_norm('destination')} AS destination,
       dep AS scheduled_departure_ts,
       coalesce(try_strptime(trim(scheduled_arrival), '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(trim(scheduled_arrival), '%Y-%m-%d %H:%M')) AS scheduled_arrival_ts,
       CAST(dep AS DATE) AS flight_date,
       coalesce(upper(trim(cancelled)) IN ('Y', 'TRUE'), false) AS cancelled_flag,
       coalesce(upper(trim(diverted)) IN ('Y', 'TRUE'), false) AS diverted_flag,
       received_at, CAST(versions AS BIGINT) AS versions
FROM typed
"""

PIVOT_OOOOI_MILESTONES_SQL = f"""
WITH m AS (
  SELECT {_norm('carrier_code')} AS carrier_code, {_num('flight_number')} AS flight_number,
         try_strptime(trim(flight_date), '%Y-%m-%d')::DATE AS flight_date, upper(trim(milestone)) AS kind,
         try_strptime(trim(event_ts), '%Y-%m-%dT%H:%M:%SZ') AS ts, message_id
  FROM ooooi_feed WHERE upper(trim(milestone)) IN ('OUT', 'OFF', 'ON', 'IN'))
SELECT carrier_code, flight_number, flight_date,
       min(ts) FILTER (WHERE kind = 'OUT') AS out_ts, min(ts) FILTER (WHERE kind = 'OFF') AS off_ts,
       min(ts) FILTER (WHERE kind = 'ON') AS on_ts, min(ts) FILTER (WHERE kind = 'IN') AS in_ts,
       CAST(count(DISTINCT message_id) AS BIGINT) AS message_count
FROM m GROUP BY carrier_code, flight_number, flight_date
"""

LOAD_SLV_AIRLINE_SQL = f"""
WITH n AS (
  SELECT coalesce({_norm('iata_code')}, {_norm('icao_code')}) AS airline_code, {_norm('iata_code')} AS iata_code,
         {_norm('icao_code')} AS icao_code, airline_name, country, alliance,
         {_norm('carrier_type_code')} AS ctype, {_norm('operating_status')} AS status, source_system, extracted_at
  FROM airline_master),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline_code ORDER BY extracted_at DESC NULLS LAST,
                                                airline_name DESC NULLS LAST) AS rn FROM n) WHERE rn = 1),
typed AS (
  SELECT *, CASE WHEN ctype IN ('PAX', 'PASSENGER', 'P') THEN 'PASSENGER'
                 WHEN ctype IN ('CGO', 'CARGO', 'C') THEN 'CARGO'
                 WHEN ctype IN ('CHT', 'CHARTER', 'H') THEN 'CHARTER' END AS carrier_type
  FROM best)
SELECT airline_code, iata_code, icao_code, airline_name, country, alliance, carrier_type,
       (status IS NULL OR status = 'ACTIVE') AS active_flag, source_system, reason IS NULL AS dq_valid_flag,
       reason AS dq_reject_reason
FROM (SELECT *, {_reasons(("length(airline_name) > 200", "airline_name longer than 200"),
                          ("ctype IS NOT NULL AND carrier_type IS NULL", "unmapped carrier_type_code"))} AS reason
      FROM typed)
"""

LOAD_SLV_EVENT_TYPE_SQL = f"""
WITH best AS (
  SELECT * FROM (SELECT *, {_norm('event_type_code')} AS code,
                        row_number() OVER (PARTITION BY {_norm('event_type_code')}
                                           ORDER BY updated_at DESC NULLS LAST, event_type_name DESC NULLS LAST) AS rn
                 FROM event_type_ref) WHERE rn = 1)
SELECT code AS event_type_code, event_type_name, event_category, description,
       ({_norm('active')} IS NULL OR {_norm('active')} = 'Y') AS active_flag, reason IS NULL AS dq_valid_flag,
       reason AS dq_reject_reason
FROM (SELECT *, {_reasons(("length(event_type_name) > 200", "event_type_name longer than 200"),
                          ("length(description) > 1000", "description longer than 1000"))} AS reason FROM best)
"""

_SLV_HISTORY = f"""
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY legacy_flight_id ORDER BY flight_date DESC NULLS LAST)
                 AS rn FROM flight_history_archive) WHERE rn = 1),
h AS (
  SELECT legacy_flight_id AS history_id, {_norm('carrier_code')} AS carrier_code,
         {_norm('origin')} AS origin_airport_code, {_norm('destination')} AS destination_airport_code,
         coalesce(try_strptime(trim(flight_date), '%Y-%m-%d'), try_strptime(trim(flight_date), '%m/%d/%Y'))::DATE
           AS flight_date,
         CASE WHEN regexp_full_match(trim(delay_minutes), '[+-]?[0-9]+') THEN try_cast(trim(delay_minutes) AS INTEGER)
         END AS delay_minutes,
         CASE WHEN upper(trim(cancelled)) IN ('Y', '1') THEN true WHEN upper(trim(cancelled)) IN ('N', '0') THEN false
         END AS cancelled_flag,
         try_cast(trim(load_factor) AS DECIMAL(5,2)) AS load_factor, data_source
  FROM best),
slv AS (
  SELECT * REPLACE (coalesce(h.cancelled_flag, false) AS cancelled_flag),
         origin_airport_code || '-' || destination_airport_code AS route_id,
         NOT (coalesce(load_factor < 0 OR load_factor > 100, false) OR h.cancelled_flag IS NULL) AS dq_valid_flag
  FROM h WHERE flight_date IS NOT NULL)
"""

LOAD_SLV_FLIGHT_HISTORY_SQL = _SLV_HISTORY + """
SELECT history_id, carrier_code, origin_airport_code, destination_airport_code, route_id, flight_date, delay_minutes,
       cancelled_flag, load_factor, data_source, dq_valid_flag FROM slv
"""

HISTORY_YEARLY_PERFORMANCE_SQL = _SLV_HISTORY + f"""
, agg AS (
  SELECT carrier_code, CAST(year(flight_date) AS INTEGER) AS year, count(*) AS flights,
         count(*) FILTER (WHERE cancelled_flag) AS cancelled, sum(delay_minutes) AS sd, count(delay_minutes) AS nd,
         sum(load_factor) AS sl, count(load_factor) AS nl
  FROM slv WHERE dq_valid_flag GROUP BY carrier_code, year(flight_date))
SELECT carrier_code, year, CAST(flights AS BIGINT) AS flights, CAST(cancelled AS BIGINT) AS cancelled,
       {_half_up('cancelled * 100', 'flights', 2, 5)} AS cancel_rate,
       {_half_up('sd', 'nd')} AS avg_delay, {_half_up('sl', 'nl', 2, 5)} AS avg_load_factor
FROM agg
"""

HISTORY_ROUTE_LOAD_FACTOR_SQL = _SLV_HISTORY + f"""
, agg AS (
  SELECT route_id, CAST(floor(year(flight_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS flights,
         count(load_factor) AS rated, sum(load_factor) AS sl
  FROM slv WHERE dq_valid_flag GROUP BY 1, 2)
SELECT route_id, decade, CAST(flights AS BIGINT) AS flights, CAST(rated AS BIGINT) AS rated,
       {_half_up('sl', 'rated', 2, 5)} AS avg_load_factor
FROM agg
"""

_SLV_MAINTENANCE = f"""
WITH hdr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY received_at DESC NULLS LAST)
                 AS rn FROM mro_work_orders) WHERE rn = 1),
lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS rn FROM mro_lines) WHERE rn = 1),
roll AS (
  SELECT work_order_id,
         sum(try_cast(trim(labor_hours) AS DECIMAL(10,2))) FILTER (WHERE upper(trim(line_type)) = 'LABOR') AS labor,
         count(*) FILTER (WHERE upper(trim(line_type)) = 'PART') AS parts,
         count(*) FILTER (WHERE upper(trim(line_type)) = 'DISCREPANCY') AS disc
  FROM lines GROUP BY work_order_id),
m AS (
  SELECT h.work_order_id AS maintenance_id, {_norm('h.station_code')} AS station_code,
         try_strptime(trim(open_ts), '%Y-%m-%d %H:%M:%S') AS s, try_strptime(trim(close_ts), '%Y-%m-%d %H:%M:%S') AS e,
         r.labor, coalesce(r.parts, 0) AS parts, coalesce(r.disc, 0) AS disc
  FROM hdr h LEFT JOIN roll r USING (work_order_id)),
slv AS (
  SELECT *, {_half_up('epoch(e) - epoch(s)', '3600')} AS downtime,
         NOT (s IS NULL OR coalesce(e < s, false)) AS dq_valid_flag
  FROM m)
"""

MAINTENANCE_BY_STATION_MONTHLY_SQL = _SLV_MAINTENANCE + """
SELECT station_code, CAST(date_trunc('month', s) AS DATE) AS month, CAST(count(*) AS BIGINT) AS work_orders,
       CAST(count(*) FILTER (WHERE e IS NULL) AS BIGINT) AS open_orders,
       CAST(coalesce(sum(downtime), 0) AS DECIMAL(12,2)) AS downtime_hours,
       CAST(coalesce(sum(labor), 0) AS DECIMAL(12,2)) AS labor_hours,
       CAST(sum(parts) AS BIGINT) AS parts, CAST(sum(disc) AS BIGINT) AS discrepancies
FROM slv WHERE dq_valid_flag GROUP BY 1, 2
"""

_SLV_SUBSCRIPTION = """
WITH s AS (
  SELECT DISTINCT
         concat_ws('|', CAST(l_orderkey AS VARCHAR), CAST(l_partkey AS VARCHAR), CAST(l_suppkey AS VARCHAR),
                   CAST(l_linenumber AS VARCHAR), strftime(l_shipdate, '%Y-%m-%d %H:%M:%S')) AS subscription_id,
         CAST(o_custkey AS VARCHAR) AS customer_id, CAST(l_partkey AS VARCHAR) AS product_code,
         CAST(o_orderdate AS DATE) AS start_date, CAST(l_shipdate AS DATE) AS end_date,
         o_orderpriority AS subscription_tier, o_orderstatus AS subscription_status
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_linenumber = 1),
slv AS (
  SELECT s.*, (c.k IS NOT NULL AND p.k IS NOT NULL AND NOT coalesce(end_date < start_date, false)) AS dq_valid_flag
  FROM s LEFT JOIN (SELECT DISTINCT CAST(c_custkey AS VARCHAR) AS k FROM customer) c ON s.customer_id = c.k
         LEFT JOIN (SELECT DISTINCT CAST(p_partkey AS VARCHAR) AS k FROM part) p ON s.product_code = p.k)
"""

LOAD_SLV_SUBSCRIPTION_SQL = _SLV_SUBSCRIPTION + "SELECT * FROM slv"

ACTIVE_SUBSCRIPTIONS_BY_PRODUCT_SQL = _SLV_SUBSCRIPTION + """
SELECT product_code, subscription_tier, CAST(count(*) AS BIGINT) AS active,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM slv WHERE dq_valid_flag AND start_date <= DATE '1997-06-30' AND (end_date IS NULL OR end_date >= DATE '1997-06-30')
GROUP BY 1, 2
"""

LOAD_SLV_CUSTOMER_SQL = """
SELECT CAST(c_custkey AS VARCHAR) AS customer_id, c_name AS customer_name, CAST(NULL AS VARCHAR) AS customer_type,
       n.n_name AS country, c_mktsegment AS segment, true AS active_flag, 'CRM' AS source_system,
       (c_name IS NOT NULL AND length(c_name) <= 200) AS dq_valid_flag
FROM customer LEFT JOIN (SELECT n_nationkey, min(n_name) AS n_name FROM nation GROUP BY 1) n
  ON c_nationkey = n.n_nationkey
"""

LOAD_SLV_DATA_PRODUCT_SQL = """
SELECT CAST(p_partkey AS VARCHAR) AS product_code, p_name AS product_name, p_type AS domain, p_brand AS delivery_type,
       CAST(NULL AS VARCHAR) AS description, true AS active_flag, 'CATALOG' AS source_system,
       p_name IS NOT NULL AS dq_valid_flag
FROM part
"""




# Consolidated flight legs: schedule, airline milestones and two trackers merged by precedence.
_SLV_FLIGHTS = f"""
WITH
legs AS ({LATEST_SCHEDULE_LEGS_SQL}),
oo AS ({PIVOT_OOOOI_MILESTONES_SQL}),
air AS (
  SELECT DISTINCT coalesce({_norm('iata_code')}, {_norm('icao_code')}) AS airline_code,
         {_norm('icao_code')} AS icao_code FROM airline_master),
apt AS (SELECT DISTINCT coalesce({_norm('iata_code')}, {_norm('icao_code')}) AS airport_code FROM airport_master),
rte AS (
  SELECT route_id, try_cast(dist AS DECIMAL(10,2)) AS distance FROM (
    SELECT {_norm('origin')} || '-' || {_norm('destination')} AS route_id,
           nullif(trim(distance_miles), '') AS dist,
           row_number() OVER (PARTITION BY {_norm('origin')} || '-' || {_norm('destination')}
                              ORDER BY nullif(trim(distance_miles), '') ASC NULLS LAST) AS rn
    FROM route_master) WHERE rn = 1),
icao1 AS (
  SELECT icao_code, min(airline_code) AS c FROM (SELECT DISTINCT airline_code, icao_code FROM air)
  WHERE icao_code IS NOT NULL GROUP BY icao_code HAVING count(*) = 1),
ul AS (
  SELECT tail_number, flight_date, min(carrier_code) AS c, min(flight_number) AS n FROM legs
  WHERE tail_number IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1),
t0 AS (
  SELECT DISTINCT provider, {_norm('callsign')} AS cs, nullif(upper(replace(trim(tail_number), '-', '')), '') AS tail,
         try_strptime(trim(flight_date), '%Y-%m-%d')::DATE AS d,
         try_strptime(trim(departure), '%Y-%m-%d %H:%M:%S') AS dep, try_strptime(trim(arrival), '%Y-%m-%d %H:%M:%S') AS arr,
         CASE WHEN regexp_full_match(trim(taxi_out), '[+-]?[0-9]+') THEN try_cast(trim(taxi_out) AS INTEGER) END AS tout,
         CASE WHEN regexp_full_match(trim(taxi_in), '[+-]?[0-9]+') THEN try_cast(trim(taxi_in) AS INTEGER) END AS tin,
         callsign, tail_number, flight_date, departure, arrival, taxi_out, taxi_in, received_at
  FROM tracking_feed),
trk AS (
  SELECT {_norm('provider')} AS provider, d, dep, arr, tout, tin, tail,
         CASE WHEN i.c IS NOT NULL THEN i.c WHEN u.c IS NOT NULL THEN u.c END AS carrier,
         CASE WHEN i.c IS NOT NULL THEN {_num('substr(cs, 4)')} WHEN u.c IS NOT NULL THEN u.n END AS num
  FROM t0 LEFT JOIN icao1 i ON substr(t0.cs, 1, 3) = i.icao_code
          LEFT JOIN ul u ON t0.tail = u.tail_number AND t0.d = u.flight_date),
tp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY carrier, num, d, provider
                          ORDER BY dep IS NULL, dep ASC NULLS FIRST, arr ASC NULLS FIRST, tout ASC NULLS FIRST,
                                   tin ASC NULLS FIRST, tail ASC NULLS FIRST) AS rn
                 FROM trk WHERE carrier IS NOT NULL AND num IS NOT NULL AND d IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT l.*, o.out_ts, o.off_ts, o.on_ts, o.in_ts,
         fa.dep AS fa_dep, fa.arr AS fa_arr, fa.tout AS fa_tout, fa.tin AS fa_tin,
         fr.dep AS fr_dep, fr.arr AS fr_arr, fr.tout AS fr_tout, fr.tin AS fr_tin
  FROM legs l
  LEFT JOIN oo o ON l.carrier_code = o.carrier_code AND l.flight_number = o.flight_number AND l.flight_date = o.flight_date
  LEFT JOIN tp fa ON fa.provider = 'FLIGHTAWARE' AND l.carrier_code = fa.carrier AND l.flight_number = fa.num
                  AND l.flight_date = fa.d
  LEFT JOIN tp fr ON fr.provider = 'FR24' AND l.carrier_code = fr.carrier AND l.flight_number = fr.num
                  AND l.flight_date = fr.d),
a AS (
  SELECT *,
    CASE WHEN NOT cancelled_flag THEN coalesce(out_ts, fa_dep, fr_dep) END AS actual_departure_ts,
    CASE WHEN NOT cancelled_flag THEN CASE WHEN out_ts IS NOT NULL THEN 'OOOOI' WHEN fa_dep IS NOT NULL
         THEN 'FLIGHTAWARE' WHEN fr_dep IS NOT NULL THEN 'FR24' END END AS actual_departure_source,
    CASE WHEN NOT cancelled_flag THEN coalesce(in_ts, fa_arr, fr_arr) END AS actual_arrival_ts,
    CASE WHEN NOT cancelled_flag THEN CASE WHEN in_ts IS NOT NULL THEN 'OOOOI' WHEN fa_arr IS NOT NULL
         THEN 'FLIGHTAWARE' WHEN fr_arr IS NOT NULL THEN 'FR24' END END AS actual_arrival_source,
    CASE WHEN NOT cancelled_flag THEN coalesce(date_sub('minute', out_ts, off_ts), fa_tout, fr_tout) END
      AS taxi_out_minutes,
    CASE WHEN NOT cancelled_flag THEN coalesce(date_sub('minute', on_ts, in_ts), fa_tin, fr_tin) END
      AS taxi_in_minutes
  FROM j),
slv AS (
  SELECT md5(concat_ws('|', coalesce(carrier_code, '~'), coalesce(flight_number, '~'),
                       coalesce(strftime(flight_date, '%Y-%m-%d'), '~'))) AS flight_id,
         schedule_id, carrier_code, flight_number, tail_number, origin AS origin_airport_code,
         destination AS destination_airport_code, origin || '-' || destination AS route_id, flight_date,
         scheduled_departure_ts, actual_departure_ts, actual_departure_source, scheduled_arrival_ts,
         actual_arrival_ts, actual_arrival_source,
         CAST(date_sub('minute', scheduled_departure_ts, actual_departure_ts) AS INTEGER) AS delay_minutes,
         CAST(taxi_out_minutes AS INTEGER) AS taxi_out_minutes, CAST(taxi_in_minutes AS INTEGER) AS taxi_in_minutes,
         r.distance AS flight_distance_miles,
         {_half_up('epoch(actual_arrival_ts) - epoch(actual_departure_ts)', '3600', 2, 6)} AS block_hours,
         cancelled_flag, diverted_flag, received_at AS updated_ts,
         (carrier_code IN (SELECT airline_code FROM air WHERE airline_code IS NOT NULL)
          AND origin IN (SELECT airport_code FROM apt WHERE airport_code IS NOT NULL)
          AND destination IN (SELECT airport_code FROM apt WHERE airport_code IS NOT NULL)
          AND scheduled_departure_ts IS NOT NULL) IS TRUE AS dq_valid_flag
  FROM a LEFT JOIN rte r ON a.origin || '-' || a.destination = r.route_id)
"""

LOAD_SLV_FLIGHT_OPERATIONS_SQL = _SLV_FLIGHTS + "SELECT * FROM slv"

DQ_GATE_VERDICT_SQL = _SLV_FLIGHTS + """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE NOT dq_valid_flag) AS BIGINT) AS invalid_rows,
       CASE WHEN count(*) FILTER (WHERE NOT dq_valid_flag) = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict FROM slv
"""

AIRLINE_ON_TIME_MONTHLY_SQL = _SLV_FLIGHTS + f"""
, agg AS (
  SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS flights,
         count(*) FILTER (WHERE cancelled_flag) AS cancelled, count(*) FILTER (WHERE delay_minutes > 15) AS delayed,
         count(*) FILTER (WHERE NOT cancelled_flag AND delay_minutes <= 15) AS strict_ok
  FROM slv WHERE dq_valid_flag GROUP BY 1, 2)
SELECT carrier_code, month, CAST(flights AS BIGINT) AS flights, CAST(cancelled AS BIGINT) AS cancelled,
       CAST(delayed AS BIGINT) AS delayed, {_half_up('(flights - delayed) * 100', 'flights', 2, 5)} AS otp_percentage,
       {_half_up('strict_ok * 100', 'flights', 2, 5)} AS otp_strict
FROM agg
"""

AIRPORT_DEPARTURE_DELAYS_DAILY_SQL = _SLV_FLIGHTS + f"""
SELECT origin_airport_code, flight_date, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE delay_minutes > 15) AS BIGINT) AS delayed_15,
       {_half_up('sum(delay_minutes)', 'count(delay_minutes)')} AS avg_delay, max(delay_minutes) AS max_delay
FROM slv WHERE dq_valid_flag AND NOT cancelled_flag AND actual_departure_ts IS NOT NULL GROUP BY 1, 2
"""

TAXI_TIMES_BY_AIRPORT_MONTHLY_SQL = _SLV_FLIGHTS + f"""
, sides AS (
  SELECT origin_airport_code AS airport_code, CAST(date_trunc('month', flight_date) AS DATE) AS month,
         taxi_out_minutes AS tout, CAST(NULL AS INTEGER) AS tin FROM slv WHERE dq_valid_flag
  UNION ALL
  SELECT destination_airport_code, CAST(date_trunc('month', flight_date) AS DATE), NULL, taxi_in_minutes
  FROM slv WHERE dq_valid_flag)
SELECT airport_code, month, CAST(count(tout) AS BIGINT) AS taxi_out_legs,
       {_half_up('sum(tout)', 'count(tout)')} AS avg_taxi_out, CAST(count(tin) AS BIGINT) AS taxi_in_legs,
       {_half_up('sum(tin)', 'count(tin)')} AS avg_taxi_in
FROM sides WHERE tout IS NOT NULL OR tin IS NOT NULL GROUP BY 1, 2
"""

ACTUALS_SOURCE_MIX_SQL = _SLV_FLIGHTS + """
SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE actual_departure_source = 'OOOOI') AS BIGINT) AS ooooi,
       CAST(count(*) FILTER (WHERE actual_departure_source = 'FLIGHTAWARE') AS BIGINT) AS flightaware,
       CAST(count(*) FILTER (WHERE actual_departure_source = 'FR24') AS BIGINT) AS fr24,
       CAST(count(*) FILTER (WHERE actual_departure_source IS NULL) AS BIGINT) AS missing
FROM slv WHERE dq_valid_flag AND NOT cancelled_flag GROUP BY 1, 2
"""

TOP_DELAYED_ROUTES_MONTHLY_SQL = _SLV_FLIGHTS + f"""
, per AS (
  SELECT route_id, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS legs,
         sum(delay_minutes) AS sd
  FROM slv WHERE dq_valid_flag AND NOT cancelled_flag AND delay_minutes IS NOT NULL GROUP BY 1, 2
  HAVING count(*) >= 20),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY CAST(sd AS DECIMAL(38,0)) / legs DESC, route_id) AS rk
  FROM per)
SELECT month, CAST(rk AS INTEGER) AS rank, route_id, CAST(legs AS BIGINT) AS legs,
       {_half_up('sd', 'legs')} AS avg_delay
FROM ranked WHERE rk <= 10
"""

FLIGHT_ID_COLLISIONS_SQL = _SLV_FLIGHTS + """
SELECT flight_id, CAST(count(DISTINCT schedule_id) AS BIGINT) AS leg_count, min(schedule_id) AS first_schedule_id,
       string_agg(DISTINCT route_id, ',' ORDER BY route_id) AS routes
FROM slv GROUP BY flight_id HAVING count(DISTINCT schedule_id) > 1
"""


_RUN_TS = "TIMESTAMP '2024-04-01 02:00:00'"

_SLV_AIRPORT = f"""
WITH n AS (
  SELECT coalesce({_norm('iata_code')}, {_norm('icao_code')}) AS airport_code, {_norm('iata_code')} AS iata_code,
         {_norm('icao_code')} AS icao_code, airport_name, city, country, region,
         nullif(trim(lat), '') AS lat_t, nullif(trim(lon), '') AS lon_t, timezone, source_system
  FROM airport_master),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY icao_code ASC NULLS LAST,
                                              airport_name ASC NULLS LAST) AS rn FROM n) WHERE rn = 1),
slv AS (
  SELECT airport_code, iata_code, icao_code, airport_name, city, country, region,
         try_cast(lat_t AS DECIMAL(9,6)) AS latitude, try_cast(lon_t AS DECIMAL(9,6)) AS longitude, timezone,
         source_system, lat_t, lon_t
  FROM best)
"""

LOAD_SLV_AIRPORT_SQL = _SLV_AIRPORT + f"""
SELECT airport_code, iata_code, icao_code, airport_name, city, country, region, latitude, longitude, timezone,
       source_system, reason IS NULL AS dq_valid_flag, reason AS dq_reject_reason
FROM (SELECT *, {_reasons(("lat_t IS NOT NULL AND latitude IS NULL", "unparsable latitude"),
                          ("lon_t IS NOT NULL AND longitude IS NULL", "unparsable longitude"),
                          ("latitude NOT BETWEEN -90 AND 90", "latitude out of range"),
                          ("longitude NOT BETWEEN -180 AND 180", "longitude out of range"))} AS reason FROM slv)
"""

LOAD_DIM_AIRPORT_SQL = f"""
WITH v AS ({LOAD_SLV_AIRPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY airport_code) AS INTEGER) AS airport_key, airport_code, airport_name, city,
       country, region, iata_code, icao_code, latitude, longitude, timezone,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM v WHERE dq_valid_flag
"""

LOAD_SLV_ROUTE_SQL = f"""
WITH n AS (
  SELECT {_norm('origin')} AS o, {_norm('destination')} AS d, nullif(trim(distance_miles), '') AS dist, region,
         route_type, {_norm('dom_intl_flag')} AS dom, source_system
  FROM route_master),
best AS (
  SELECT * FROM (SELECT *, o || '-' || d AS route_id,
                        row_number() OVER (PARTITION BY o || '-' || d ORDER BY dist ASC NULLS LAST, region, route_type,
                                           dom, source_system) AS rn FROM n) WHERE rn = 1),
apt AS (SELECT DISTINCT coalesce({_norm('iata_code')}, {_norm('icao_code')}) AS code FROM airport_master)
SELECT route_id, o AS origin_airport_code, d AS destination_airport_code,
       try_cast(dist AS DECIMAL(10,2)) AS route_distance_miles, region, route_type,
       CASE dom WHEN 'D' THEN 'DOMESTIC' WHEN 'I' THEN 'INTERNATIONAL' END AS domestic_international, source_system,
       reason IS NULL AS dq_valid_flag, reason AS dq_reject_reason
FROM (SELECT *, {_reasons(
        ("NOT coalesce(o IN (SELECT code FROM apt WHERE code IS NOT NULL), false)", "unknown origin airport"),
        ("NOT coalesce(d IN (SELECT code FROM apt WHERE code IS NOT NULL), false)", "unknown destination airport"),
        ("dist IS NOT NULL AND try_cast(dist AS DECIMAL(10,2)) IS NULL", "unparsable distance"),
        ("try_cast(dist AS DECIMAL(10,2)) < 0", "negative distance"))} AS reason FROM best)
"""

LOAD_DIM_AIRLINE_SQL = f"""
WITH v AS ({LOAD_SLV_AIRLINE_SQL})
SELECT CAST(row_number() OVER (ORDER BY airline_code) AS INTEGER) AS airline_key, airline_code, airline_name, country,
       alliance, carrier_type, active_flag, source_system, {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM v WHERE dq_valid_flag
"""

LOAD_DIM_EVENT_TYPE_SQL = f"""
WITH v AS ({LOAD_SLV_EVENT_TYPE_SQL})
SELECT CAST(row_number() OVER (ORDER BY event_type_code) AS INTEGER) AS event_type_key, event_type_code,
       event_type_name, event_category, description, 'EVENT_REF' AS source_system,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM v WHERE dq_valid_flag
"""

LOAD_DIM_CUSTOMER_SQL = f"""
WITH v AS ({LOAD_SLV_CUSTOMER_SQL})
SELECT CAST(row_number() OVER (ORDER BY CAST(customer_id AS BIGINT)) AS INTEGER) AS customer_key, customer_id,
       customer_name, customer_type, country, segment, active_flag,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM v WHERE dq_valid_flag
"""

LOAD_DIM_DATA_PRODUCT_SQL = f"""
WITH v AS ({LOAD_SLV_DATA_PRODUCT_SQL})
SELECT CAST(row_number() OVER (ORDER BY CAST(product_code AS BIGINT)) AS INTEGER) AS product_key, product_code,
       product_name, domain, delivery_type, active_flag, {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM v WHERE dq_valid_flag
"""

LOAD_DIM_ROUTE_SQL = f"""
WITH r AS ({LOAD_SLV_ROUTE_SQL}), a AS ({LOAD_DIM_AIRPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY route_id) AS INTEGER) AS route_key, route_id,
       ao.airport_key AS origin_airport_key, ad.airport_key AS destination_airport_key, r.route_distance_miles, r.region,
       r.route_type, r.domestic_international, {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM r LEFT JOIN a ao ON r.origin_airport_code = ao.airport_code
       LEFT JOIN a ad ON r.destination_airport_code = ad.airport_code
WHERE r.dq_valid_flag
"""

LOAD_FACT_ROUTE_PERFORMANCE_SQL = _SLV_FLIGHTS + f"""
, dr AS ({LOAD_DIM_ROUTE_SQL}),
agg AS (
  SELECT route_id, flight_date, count(*) AS fc, count(*) FILTER (WHERE delay_minutes > 15) AS dc,
         count(*) FILTER (WHERE cancelled_flag) AS cc, sum(delay_minutes) AS sd, count(delay_minutes) AS nd
  FROM slv WHERE dq_valid_flag GROUP BY 1, 2),
keyed AS (
  SELECT agg.*, CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key, dr.route_key FROM agg
  LEFT JOIN dr USING (route_id))
SELECT CAST(row_number() OVER (ORDER BY date_key, route_id) AS BIGINT) AS route_perf_key, route_id, date_key,
       route_key, CAST(fc AS INTEGER) AS flight_count, CAST(dc AS INTEGER) AS delay_count,
       CAST(cc AS INTEGER) AS cancel_count, {_half_up('sd', 'nd')} AS avg_delay_minutes,
       {_half_up('(fc - dc) * 100', 'fc', 2, 5)} AS otp_percentage,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM keyed
"""

# Every pair of work orders on one aircraft, compared directly (the brute-force form of the date-bucketed join).
OVERLAPPING_WORK_ORDERS_SQL = _SLV_MAINTENANCE.replace(
    "SELECT h.work_order_id AS maintenance_id,",
    "SELECT h.work_order_id AS maintenance_id, nullif(upper(replace(trim(h.tail_number), '-', '')), '') AS tail,"
) + f"""
SELECT a.tail AS tail_number, a.maintenance_id AS first_id, b.maintenance_id AS second_id,
       {_half_up('epoch(least(a.e, b.e)) - epoch(greatest(a.s, b.s))', '3600')} AS overlap_hours
FROM slv a JOIN slv b ON a.tail = b.tail AND a.maintenance_id < b.maintenance_id
WHERE a.dq_valid_flag AND b.dq_valid_flag AND a.e IS NOT NULL AND b.e IS NOT NULL AND a.s < b.e AND b.s < a.e
"""


_SLV_EVENTS = f"""
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY published_at ASC NULLS LAST,
                                              payload ASC NULLS FIRST) AS rn FROM flight_messages)
  WHERE rn = 1 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
p AS (
  SELECT message_id, published_at,
         coalesce(json_type(payload, '$.flight'), 'NULL') <> 'NULL' AS has_flight,
         json_extract_string(payload, '$.flight.carrier') AS fc, json_extract_string(payload, '$.flight.number') AS fn,
         json_extract_string(payload, '$.flight.date') AS fd, json_extract_string(payload, '$.type') AS typ,
         try_strptime(trim(json_extract_string(payload, '$.ts')), '%Y-%m-%dT%H:%M:%SZ') AS ts,
         json_extract_string(payload, '$.producer') AS producer_system,
         json_extract_string(payload, '$.consumer') AS consumer_system,
         CASE WHEN json_type(payload, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.bytes')::BIGINT
         END AS bytes,
         CASE WHEN json_type(payload, '$.count') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.count')::BIGINT
         END AS cnt
  FROM best),
et AS (SELECT DISTINCT {_norm('event_type_code')} AS code FROM event_type_ref),
slv AS (
  SELECT message_id AS event_id,
         CASE WHEN has_flight THEN md5(concat_ws('|', coalesce({_norm('fc')}, '~'), coalesce({_num('fn')}, '~'),
                                                coalesce(trim(fd), '~'))) END AS flight_id,
         {_norm('typ')} AS event_type_code, coalesce(ts, published_at) AS event_timestamp, producer_system,
         consumer_system, CAST(bytes AS INTEGER) AS message_size_bytes, CAST(coalesce(cnt, 1) AS INTEGER) AS event_count,
         ({_norm('typ')} IN (SELECT code FROM et WHERE code IS NOT NULL) AND ts IS NOT NULL) IS TRUE AS dq_valid_flag
  FROM p)
"""

LOAD_SLV_FLIGHT_EVENTS_SQL = _SLV_EVENTS + "SELECT * FROM slv"

MESSAGE_BUS_TRAFFIC_SQL = _SLV_EVENTS + f"""
SELECT producer_system, consumer_system, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(message_size_bytes) AS BIGINT) AS bytes,
       {_half_up('sum(message_size_bytes)', 'count(message_size_bytes)', 2, 12)} AS avg_bytes,
       CAST(count(flight_id) AS BIGINT) AS with_flight
FROM slv WHERE dq_valid_flag GROUP BY 1, 2
"""


# The Type 2 aircraft dimension after every registry extract, stated without a loop: per tail, each valid extract
# either opens a version (first appearance, or a different operator) or overwrites the current one.
LOAD_DIM_AIRCRAFT_SQL = f"""
WITH air AS (SELECT airline_code, iata_code, icao_code, dq_valid_flag FROM ({LOAD_SLV_AIRLINE_SQL})),
cand AS (
  SELECT airline_code AS cand, airline_code AS std, 0 AS prio FROM air
  UNION ALL SELECT iata_code, airline_code, 1 FROM air UNION ALL SELECT icao_code, airline_code, 2 FROM air),
res AS (
  SELECT cand, std FROM (SELECT *, row_number() OVER (PARTITION BY cand ORDER BY prio, std) AS rn FROM cand
                         WHERE cand IS NOT NULL) WHERE rn = 1),
dim_airline AS (
  SELECT airline_code, CAST(row_number() OVER (ORDER BY airline_code) AS INTEGER) AS airline_key FROM air
  WHERE dq_valid_flag),
reg AS (
  SELECT * FROM (
    SELECT snapshot_date, nullif(upper(replace(trim(tail_number), '-', '')), '') AS tail, aircraft_type, manufacturer,
           serial_number, nullif(trim(delivery_dt), '') AS deliv, nullif(trim(retirement_dt), '') AS retire,
           {_norm('operator_code')} AS op_raw, registry_country,
           row_number() OVER (PARTITION BY snapshot_date, nullif(upper(replace(trim(tail_number), '-', '')), '')
                              ORDER BY serial_number ASC NULLS LAST, aircraft_type, manufacturer, delivery_dt,
                                       retirement_dt, operator_code, registry_country) AS rn
    FROM aircraft_registry) WHERE rn = 1),
typed AS (
  SELECT reg.*, coalesce(try_strptime(deliv, '%Y-%m-%d'), try_strptime(deliv, '%m/%d/%Y'))::DATE AS delivery_date,
         coalesce(try_strptime(retire, '%Y-%m-%d'), try_strptime(retire, '%m/%d/%Y'))::DATE AS retirement_date,
         res.std AS op_code
  FROM reg LEFT JOIN res ON reg.op_raw = res.cand),
v AS (
  SELECT tail, snapshot_date, aircraft_type, manufacturer, CAST(year(delivery_date) AS SMALLINT) AS delivery_year,
         CAST(year(retirement_date) AS SMALLINT) AS retirement_year, op_code
  FROM typed
  WHERE NOT ((deliv IS NOT NULL AND delivery_date IS NULL) OR (retire IS NOT NULL AND retirement_date IS NULL)
             OR (op_raw IS NOT NULL AND op_code IS NULL))),
seq AS (
  SELECT *, lag(op_code) OVER w AS prev_op, row_number() OVER w AS k FROM v
  WINDOW w AS (PARTITION BY tail ORDER BY snapshot_date)),
grp AS (
  SELECT *, sum(CASE WHEN k = 1 OR op_code IS DISTINCT FROM prev_op THEN 1 ELSE 0 END)
              OVER (PARTITION BY tail ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS ver
  FROM seq),
vers AS (
  SELECT tail, ver, min(snapshot_date) AS start, arg_max_null(aircraft_type, snapshot_date) AS aircraft_type,
         arg_max_null(manufacturer, snapshot_date) AS manufacturer, arg_max_null(delivery_year, snapshot_date) AS delivery_year,
         arg_max_null(retirement_year, snapshot_date) AS retirement_year, arg_max_null(op_code, snapshot_date) AS op_code
  FROM grp GROUP BY tail, ver),
keyed AS (
  SELECT vers.*,
         (SELECT count(*) FROM vers v2 WHERE v2.start < vers.start)
           + row_number() OVER (PARTITION BY start ORDER BY tail) AS aircraft_key,
         lead(start) OVER (PARTITION BY tail ORDER BY start) AS next_start
  FROM vers)
SELECT CAST(aircraft_key AS INTEGER) AS aircraft_key, tail AS tail_number, aircraft_type, manufacturer, delivery_year,
       retirement_year, a.airline_key AS operator_airline_key, start AS effective_start_date,
       CAST(next_start - INTERVAL 1 DAY AS DATE) AS effective_end_date, next_start IS NULL AS is_current_flag,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM keyed LEFT JOIN dim_airline a ON keyed.op_code = a.airline_code
"""


_FACT_KEYS = ("date_key", "airline_key", "aircraft_key", "route_key", "origin_airport_key", "destination_airport_key",
              "schedule_id")

# The flight fact after one load into an empty target: valid rows, newest per flight id, six lookups, ranked keys.
_FACT_FLIGHTS = _SLV_FLIGHTS + f"""
, dd AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_ts DESC NULLS LAST,
                                              schedule_id DESC NULLS LAST) AS rn
                 FROM slv WHERE dq_valid_flag) WHERE rn = 1),
dal AS ({LOAD_DIM_AIRLINE_SQL}), dap AS ({LOAD_DIM_AIRPORT_SQL}), drt AS ({LOAD_DIM_ROUTE_SQL}),
dac AS ({LOAD_DIM_AIRCRAFT_SQL}),
k AS (
  SELECT dd.*, CAST(strftime(dd.flight_date, '%Y%m%d') AS INTEGER) AS date_key, dal.airline_key,
         ao.airport_key AS origin_airport_key, ad.airport_key AS destination_airport_key, drt.route_key,
         ac.aircraft_key
  FROM dd LEFT JOIN dal ON dd.carrier_code = dal.airline_code
          LEFT JOIN dap ao ON dd.origin_airport_code = ao.airport_code
          LEFT JOIN dap ad ON dd.destination_airport_code = ad.airport_code
          LEFT JOIN drt ON dd.route_id = drt.route_id
          LEFT JOIN dac ac ON dd.tail_number = ac.tail_number AND dd.flight_date >= ac.effective_start_date
                          AND dd.flight_date <= coalesce(ac.effective_end_date, DATE '9999-12-31')),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY date_key, flight_id) AS BIGINT) AS flight_key, flight_id, date_key,
         airline_key, aircraft_key, route_key, origin_airport_key, destination_airport_key, schedule_id,
         scheduled_departure_ts, actual_departure_ts, scheduled_arrival_ts, actual_arrival_ts, delay_minutes,
         taxi_out_minutes, taxi_in_minutes, flight_distance_miles, block_hours, cancelled_flag, diverted_flag,
         {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts, tail_number, flight_date
  FROM k)
"""

LOAD_FACT_FLIGHT_OPERATIONS_SQL = _FACT_FLIGHTS + """
SELECT flight_key, flight_id, date_key, airline_key, aircraft_key, route_key, origin_airport_key,
       destination_airport_key, schedule_id, scheduled_departure_ts, actual_departure_ts, scheduled_arrival_ts,
       actual_arrival_ts, delay_minutes, taxi_out_minutes, taxi_in_minutes, flight_distance_miles, block_hours,
       cancelled_flag, diverted_flag, dw_created_ts, dw_updated_ts
FROM fact
"""

NULL_KEY_PROFILE_SQL = _FACT_FLIGHTS + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM fact" for c in _FACT_KEYS)

ASSERT_NOT_NULL_SQL = _FACT_FLIGHTS + " UNION ALL ".join(
    f"SELECT 'fact_flight_operations' AS table_name, '{c}' AS column_name, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'PASS' ELSE 'FAIL: ' || "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS VARCHAR) || ' NULL(s) found in fact_flight_operations.{c}' END "
    f"AS result FROM fact"
    for c in ("date_key", "airline_key", "origin_airport_key", "destination_airport_key", "route_key", "aircraft_key",
              "schedule_id"))

FACT_FLIGHTS_UNKNOWN_MEMBER_SQL = _FACT_FLIGHTS + """
SELECT flight_id, coalesce(airline_key, -1) AS airline_key, coalesce(aircraft_key, -1) AS aircraft_key,
       coalesce(route_key, -1) AS route_key, coalesce(origin_airport_key, -1) AS origin_airport_key,
       coalesce(destination_airport_key, -1) AS destination_airport_key
FROM fact
"""

AIRCRAFT_AS_OF_MISSES_SQL = _FACT_FLIGHTS + """
, firsts AS (SELECT tail_number, min(effective_start_date) AS first_start FROM dac GROUP BY 1)
SELECT dd.flight_id, dd.tail_number, dd.flight_date,
       CASE WHEN f.first_start IS NULL THEN 'UNKNOWN_TAIL' WHEN dd.flight_date < f.first_start
            THEN 'BEFORE_FIRST_VERSION' ELSE 'GAP' END AS reason
FROM dd LEFT JOIN firsts f ON dd.tail_number = f.tail_number
WHERE dd.tail_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dac WHERE dac.tail_number = dd.tail_number AND dd.flight_date >= dac.effective_start_date
                      AND dd.flight_date <= coalesce(dac.effective_end_date, DATE '9999-12-31'))
"""

LOAD_FACT_FLIGHT_EVENTS_SQL = _FACT_FLIGHTS.replace("WITH\nlegs AS (", "WITH\nevsrc AS (" + _SLV_EVENTS.replace(
    "slv AS (", "slv_ev AS (") + " SELECT * FROM slv_ev),\nlegs AS (", 1) + f"""
, det AS ({LOAD_DIM_EVENT_TYPE_SQL}),
ev AS (
  SELECT e.*, fact.flight_key, det.event_type_key,
         CAST(strftime(e.event_timestamp, '%Y%m%d') AS INTEGER) AS date_key
  FROM evsrc e LEFT JOIN fact ON e.flight_id = fact.flight_id
               LEFT JOIN det ON e.event_type_code = det.event_type_code
  WHERE e.dq_valid_flag)
SELECT CAST(row_number() OVER (ORDER BY date_key, event_id) AS BIGINT) AS event_key, event_id, flight_key,
       event_type_key, date_key, event_timestamp, producer_system, consumer_system, message_size_bytes, event_count,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM ev
"""


def _with(base: str, name: str, body: str) -> str:
    """Prefix a WITH statement with one more named query (``body`` is a complete statement)."""
    head, rest = base.split("WITH", 1)
    return f"{head}WITH {name} AS ({body}),{rest}"


LOAD_FACT_FLIGHT_HISTORY_SQL = _with(_FACT_FLIGHTS, "hist", LOAD_SLV_FLIGHT_HISTORY_SQL) + f"""
, uniq AS (
  SELECT airline_key, route_key, date_key, min(flight_key) AS flight_key FROM fact
  WHERE airline_key IS NOT NULL AND route_key IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) = 1),
h AS (
  SELECT hist.*, dal.airline_key, drt.route_key, CAST(strftime(hist.flight_date, '%Y%m%d') AS INTEGER) AS date_key
  FROM hist LEFT JOIN dal ON hist.carrier_code = dal.airline_code LEFT JOIN drt ON hist.route_id = drt.route_id
  WHERE hist.dq_valid_flag)
SELECT CAST(row_number() OVER (ORDER BY h.date_key, history_id) AS BIGINT) AS history_key, history_id, u.flight_key,
       h.airline_key, h.route_key, h.date_key, delay_minutes, cancelled_flag, load_factor, data_source,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM h LEFT JOIN uniq u ON h.airline_key = u.airline_key AND h.route_key = u.route_key AND h.date_key = u.date_key
"""

LOAD_FACT_PRODUCT_SUBSCRIPTIONS_SQL = _SLV_SUBSCRIPTION + f"""
, dc AS ({LOAD_DIM_CUSTOMER_SQL}), dp AS ({LOAD_DIM_DATA_PRODUCT_SQL})
SELECT CAST(row_number() OVER (ORDER BY subscription_id) AS BIGINT) AS subscription_key, subscription_id,
       dc.customer_key, dp.product_key, start_date, end_date, subscription_tier, subscription_status,
       {_RUN_TS} AS dw_created_ts, {_RUN_TS} AS dw_updated_ts
FROM slv LEFT JOIN dc ON slv.customer_id = dc.customer_id LEFT JOIN dp ON slv.product_code = dp.product_code
WHERE slv.dq_valid_flag
"""

EVENT_VOLUME_DAILY_SQL = f"""
WITH ef AS ({LOAD_FACT_FLIGHT_EVENTS_SQL}), det AS ({LOAD_DIM_EVENT_TYPE_SQL})
SELECT det.event_type_code, ef.date_key, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(event_count) AS BIGINT) AS events, CAST(sum(message_size_bytes) AS BIGINT) AS bytes,
       CAST(count(flight_key) AS BIGINT) AS linked
FROM ef LEFT JOIN det ON ef.event_type_key = det.event_type_key GROUP BY 1, 2
"""

DELAY_NOTICE_COVERAGE_SQL = _with(_with(_FACT_FLIGHTS, "ef", LOAD_FACT_FLIGHT_EVENTS_SQL), "det2",
                                  LOAD_DIM_EVENT_TYPE_SQL) + f"""
, noticed AS (
  SELECT DISTINCT flight_key FROM ef JOIN det2 ON ef.event_type_key = det2.event_type_key
  WHERE det2.event_type_code = 'DELAY_NOTE' AND flight_key IS NOT NULL),
d AS (
  SELECT dal.airline_code, CAST(date_trunc('month', strptime(CAST(fact.date_key AS VARCHAR), '%Y%m%d')) AS DATE)
           AS month, n.flight_key IS NOT NULL AS hit
  FROM fact LEFT JOIN dal ON fact.airline_key = dal.airline_key LEFT JOIN noticed n ON fact.flight_key = n.flight_key
  WHERE fact.delay_minutes > 15)
SELECT airline_code, month, CAST(count(*) AS BIGINT) AS delayed_flights,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS noticed,
       {_half_up('count(*) FILTER (WHERE hit) * 100', 'count(*)', 2, 5)} AS coverage_pct
FROM d GROUP BY 1, 2
"""

_TRACKERS = _SLV_FLIGHTS.split("tp AS (", 1)[0].rstrip().rstrip(",") + "\n"

RESOLVE_TRACKER_FLIGHTS_SQL = _TRACKERS + """
SELECT t0.provider,
       CASE WHEN i.c IS NOT NULL THEN i.c WHEN u.c IS NOT NULL THEN u.c END AS carrier_code,
       CASE WHEN i.c IS NOT NULL THEN """ + _num("substr(t0.cs, 4)") + """ WHEN u.c IS NOT NULL THEN u.n END
         AS flight_number,
       t0.d AS flight_date, t0.tail AS tail_number, t0.dep AS departure_ts, t0.arr AS arrival_ts, t0.tout AS taxi_out,
       t0.tin AS taxi_in,
       CASE WHEN i.c IS NOT NULL THEN 'CALLSIGN' WHEN u.c IS NOT NULL THEN 'TAIL' ELSE 'NONE' END AS resolved_by
FROM t0 LEFT JOIN icao1 i ON substr(t0.cs, 1, 3) = i.icao_code
        LEFT JOIN ul u ON t0.tail = u.tail_number AND t0.d = u.flight_date
"""

UNRESOLVED_TRACKER_ROWS_SQL = _TRACKERS + """
, lk AS (SELECT DISTINCT carrier_code, flight_number, flight_date FROM legs),
r AS (
  SELECT t0.provider,
         CASE WHEN i.c IS NULL AND u.c IS NULL THEN 'UNRESOLVED'
              WHEN NOT EXISTS (SELECT 1 FROM lk WHERE lk.carrier_code = coalesce(i.c, u.c)
                               AND lk.flight_number = CASE WHEN i.c IS NOT NULL THEN """ + _num("substr(t0.cs, 4)") + \
    """ ELSE u.n END AND lk.flight_date = t0.d) THEN 'NO_LEG' END AS reason
  FROM t0 LEFT JOIN icao1 i ON substr(t0.cs, 1, 3) = i.icao_code
          LEFT JOIN ul u ON t0.tail = u.tail_number AND t0.d = u.flight_date)
SELECT provider, reason, CAST(count(*) AS BIGINT) AS row_count FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LOAD_SLV_AIRCRAFT_MAINTENANCE_SQL = _SLV_MAINTENANCE.replace(
    "SELECT h.work_order_id AS maintenance_id,",
    "SELECT h.work_order_id AS maintenance_id, nullif(upper(replace(trim(h.tail_number), '-', '')), '') AS tail,"
    " h.wo_type_cd,").replace(
    "roll AS (",
    """tech AS (
  SELECT work_order_id, min(technician_id) AS tech FROM (
    SELECT work_order_id, technician_id, total, max(total) OVER (PARTITION BY work_order_id) AS best FROM (
      SELECT work_order_id, technician_id, sum(try_cast(trim(labor_hours) AS DECIMAL(10,2))) AS total FROM lines
      WHERE upper(trim(line_type)) = 'LABOR' AND technician_id IS NOT NULL GROUP BY 1, 2)
    WHERE total IS NOT NULL) WHERE total = best GROUP BY 1),
roll AS (""").replace(
    "FROM hdr h LEFT JOIN roll r USING (work_order_id)),",
    "FROM hdr h LEFT JOIN roll r USING (work_order_id)),\nmt AS (SELECT work_order_id AS wid, tech FROM tech),") + """
SELECT maintenance_id, tail AS tail_number, wo_type_cd AS maintenance_type, s AS maintenance_start_ts,
       e AS maintenance_end_ts, downtime AS downtime_hours, CAST(labor AS DECIMAL(10,2)) AS total_labor_hours,
       mt.tech AS primary_technician_id, CAST(parts AS INTEGER) AS parts_count, CAST(disc AS INTEGER) AS discrepancy_count,
       station_code, dq_valid_flag
FROM slv LEFT JOIN mt ON slv.maintenance_id = mt.wid
"""


# Daily aircraft utilisation. Ground time is computed by brute force: every positive gap between consecutive legs,
# less its overlap with every merged island of closed work orders of the tail.
_UTILIZATION = _with(_FACT_FLIGHTS, "mslv", LOAD_SLV_AIRCRAFT_MAINTENANCE_SQL) + f"""
, vf AS (SELECT * FROM slv WHERE dq_valid_flag),
vm AS (SELECT * FROM mslv WHERE dq_valid_flag),
fly AS (
  SELECT tail_number, flight_date, count(*) AS fc, sum(block_hours) AS uh, sum(delay_minutes) AS sd,
         count(delay_minutes) AS nd FROM vf GROUP BY 1, 2),
mnt AS (
  SELECT tail_number, CAST(maintenance_start_ts AS DATE) AS flight_date, sum(downtime_hours) AS mh,
         sum(total_labor_hours) AS lh, sum(parts_count) AS pc, sum(discrepancy_count) AS dc FROM vm GROUP BY 1, 2),
iv AS (
  SELECT tail_number, maintenance_start_ts AS s, maintenance_end_ts AS e FROM vm
  WHERE maintenance_start_ts IS NOT NULL AND maintenance_end_ts IS NOT NULL AND maintenance_end_ts > maintenance_start_ts),
iv2 AS (
  SELECT *, max(e) OVER (PARTITION BY tail_number ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prev_e FROM iv),
iv3 AS (
  SELECT *, sum(CASE WHEN prev_e IS NULL OR s > prev_e THEN 1 ELSE 0 END)
              OVER (PARTITION BY tail_number ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM iv2),
islands AS (SELECT tail_number, min(s) AS s, max(e) AS e FROM iv3 GROUP BY tail_number, island),
legs2 AS (
  SELECT tail_number, flight_date, actual_departure_ts AS dep,
         lag(actual_arrival_ts) OVER (PARTITION BY tail_number, flight_date
                                      ORDER BY actual_departure_ts, actual_arrival_ts, schedule_id) AS prev_arr
  FROM vf WHERE tail_number IS NOT NULL AND actual_departure_ts IS NOT NULL AND actual_arrival_ts IS NOT NULL),
gaps AS (
  SELECT g.tail_number, g.flight_date,
         epoch(g.dep) - epoch(g.prev_arr)
           - coalesce((SELECT sum(epoch(least(i.e, g.dep)) - epoch(greatest(i.s, g.prev_arr))) FROM islands i
                       WHERE i.tail_number = g.tail_number AND i.s < g.dep AND i.e > g.prev_arr), 0) AS secs
  FROM legs2 g WHERE g.prev_arr IS NOT NULL AND g.dep > g.prev_arr),
gh AS (SELECT tail_number, flight_date, {_half_up('sum(secs)', '3600')} AS ground_hours FROM gaps GROUP BY 1, 2),
day AS (
  SELECT coalesce(fly.tail_number, mnt.tail_number) AS tail_number,
         coalesce(fly.flight_date, mnt.flight_date) AS flight_date, coalesce(fly.fc, 0) AS flight_count,
         CAST(fly.uh AS DECIMAL(10,2)) AS utilization_hours, {_half_up('fly.sd', 'fly.nd')} AS average_delay_minutes,
         CAST(mnt.mh AS DECIMAL(10,2)) AS maintenance_hours, CAST(mnt.lh AS DECIMAL(10,2)) AS total_labor_hours,
         CAST(mnt.pc AS INTEGER) AS total_parts_used, CAST(mnt.dc AS INTEGER) AS total_discrepancies
  FROM fly FULL OUTER JOIN mnt ON fly.tail_number IS NOT DISTINCT FROM mnt.tail_number
                              AND fly.flight_date = mnt.flight_date),
util AS (
  SELECT day.*, gh.ground_hours,
         CAST(24 - coalesce(utilization_hours, 0) - coalesce(maintenance_hours, 0) - coalesce(gh.ground_hours, 0)
              AS DECIMAL(10,2)) AS available_hours,
         CAST(strftime(day.flight_date, '%Y%m%d') AS INTEGER) AS date_key, ac.aircraft_key,
         ac.operator_airline_key
  FROM day LEFT JOIN gh ON day.tail_number = gh.tail_number AND day.flight_date = gh.flight_date
           LEFT JOIN dac ac ON day.tail_number = ac.tail_number AND day.flight_date >= ac.effective_start_date
                           AND day.flight_date <= coalesce(ac.effective_end_date, DATE '9999-12-31'))
"""

LOAD_FACT_AIRCRAFT_UTILIZATION_SQL = _UTILIZATION + """
SELECT CAST(row_number() OVER (ORDER BY date_key, tail_number NULLS FIRST) AS BIGINT) AS utilization_key, tail_number,
       date_key, aircraft_key, operator_airline_key, CAST(flight_count AS INTEGER) AS flight_count, utilization_hours,
       ground_hours, maintenance_hours, available_hours, total_labor_hours, total_parts_used, total_discrepancies,
       average_delay_minutes
FROM util
"""

HOUR_BUDGET_VIOLATIONS_SQL = _UTILIZATION + """
, t AS (
  SELECT *, CAST(coalesce(utilization_hours, 0) + coalesce(maintenance_hours, 0) + coalesce(ground_hours, 0)
                 + coalesce(available_hours, 0) AS DECIMAL(12,2)) AS total FROM util)
SELECT tail_number, date_key, utilization_hours, maintenance_hours, ground_hours, available_hours, total,
       CASE WHEN total <> 24 THEN 'TOTAL' ELSE 'NEGATIVE' END AS reason
FROM t WHERE total <> 24 OR coalesce(utilization_hours, 0) < 0 OR coalesce(maintenance_hours, 0) < 0
          OR coalesce(ground_hours, 0) < 0 OR coalesce(available_hours, 0) < 0
"""

FLEET_UTILIZATION_MONTHLY_SQL = _UTILIZATION + f"""
, g AS (
  SELECT operator_airline_key, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS aircraft_days,
         count(DISTINCT tail_number) AS aircraft, sum(flight_count) AS flights,
         CAST(sum(coalesce(utilization_hours, 0)) AS DECIMAL(12,2)) AS utilization_hours,
         CAST(sum(coalesce(maintenance_hours, 0)) AS DECIMAL(12,2)) AS maintenance_hours
  FROM util GROUP BY 1, 2)
SELECT operator_airline_key, month, CAST(aircraft_days AS BIGINT) AS aircraft_days, CAST(aircraft AS BIGINT) AS aircraft,
       CAST(flights AS BIGINT) AS flights, utilization_hours, maintenance_hours,
       {_half_up('utilization_hours', 'aircraft_days')} AS avg_daily_utilization
FROM g
"""


# Jobs whose result must equal a projection of one of the loads above.
SCD2_MERGE_LATEST_SNAPSHOT_SQL = f"""
SELECT aircraft_key, tail_number, operator_airline_key, effective_start_date, effective_end_date, is_current_flag
FROM ({LOAD_DIM_AIRCRAFT_SQL})
"""

BACKFILL_HISTORY_BY_YEAR_SQL = f"""
SELECT history_key, history_id, flight_key, airline_key, route_key, date_key, load_factor
FROM ({LOAD_FACT_FLIGHT_HISTORY_SQL})
"""

RERUN_FLIGHT_LOAD_IDEMPOTENT_SQL = f"""
SELECT flight_key, flight_id, dw_created_ts, TIMESTAMP '2024-04-02 02:00:00' AS dw_updated_ts
FROM ({LOAD_FACT_FLIGHT_OPERATIONS_SQL})
"""

STREAM_FACT_FLIGHT_EVENTS_SQL = f"""
SELECT event_key, event_id, flight_key, event_type_key, date_key, event_count FROM ({LOAD_FACT_FLIGHT_EVENTS_SQL})
"""


TAIL_DAY_ROTATION_SQL = _SLV_FLIGHTS + """
SELECT tail_number, flight_date, CAST(row_number() OVER w AS INTEGER) AS leg_seq, schedule_id, origin_airport_code,
       destination_airport_code, actual_departure_ts, actual_arrival_ts,
       CAST(date_sub('minute', lag(actual_arrival_ts) OVER w, actual_departure_ts) AS INTEGER) AS turnaround_minutes
FROM slv
WHERE dq_valid_flag AND tail_number IS NOT NULL AND actual_departure_ts IS NOT NULL AND actual_arrival_ts IS NOT NULL
WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY actual_departure_ts, actual_arrival_ts, schedule_id)
"""

HUB_CARRIER_DAILY_SHARE_SQL = _SLV_FLIGHTS + f"""
, pc AS (SELECT carrier_code, sum(message_count) AS m FROM oo GROUP BY 1),
hub AS (SELECT carrier_code AS hub FROM pc ORDER BY m DESC, carrier_code ASC LIMIT 1),
ld AS (SELECT flight_date, carrier_code, count(*) AS l, count(*) FILTER (WHERE delay_minutes > 15) AS dl
       FROM slv WHERE dq_valid_flag GROUP BY 1, 2),
md AS (SELECT flight_date, carrier_code, sum(message_count) AS ms FROM oo GROUP BY 1, 2),
day AS (
  SELECT coalesce(ld.flight_date, md.flight_date) AS flight_date, coalesce(ld.carrier_code, md.carrier_code) AS c,
         ld.l, ld.dl, md.ms
  FROM ld FULL OUTER JOIN md ON ld.flight_date = md.flight_date AND ld.carrier_code = md.carrier_code),
agg AS (
  SELECT flight_date, coalesce(sum(l), 0) AS legs, coalesce(sum(l) FILTER (WHERE c = (SELECT hub FROM hub)), 0)
           AS hub_legs, coalesce(sum(dl), 0) AS delayed,
         coalesce(sum(dl) FILTER (WHERE c = (SELECT hub FROM hub)), 0) AS hub_delayed,
         coalesce(sum(ms), 0) AS messages, coalesce(sum(ms) FILTER (WHERE c = (SELECT hub FROM hub)), 0) AS hub_messages
  FROM day WHERE flight_date IS NOT NULL GROUP BY 1)
SELECT flight_date, CAST(legs AS BIGINT) AS legs, CAST(hub_legs AS BIGINT) AS hub_legs,
       {_half_up('hub_legs * 100', 'legs', 2, 5)} AS hub_leg_pct, CAST(delayed AS BIGINT) AS delayed,
       CAST(hub_delayed AS BIGINT) AS hub_delayed, CAST(messages AS BIGINT) AS messages,
       CAST(hub_messages AS BIGINT) AS hub_messages, {_half_up('hub_messages * 100', 'messages', 2, 5)} AS hub_message_pct
FROM agg
"""


LOAD_DIM_DATE_SQL = """
WITH d AS (
  SELECT CAST(coalesce(try_strptime(trim(scheduled_departure), '%Y-%m-%dT%H:%M:%SZ'),
                       try_strptime(trim(scheduled_departure), '%Y-%m-%d %H:%M')) AS DATE) AS d FROM flight_schedule
  UNION ALL
  SELECT coalesce(try_strptime(trim(flight_date), '%Y-%m-%d'), try_strptime(trim(flight_date), '%m/%d/%Y'))::DATE
  FROM flight_history_archive),
span AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
f AS (
  SELECT date, date IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) AS holiday,
         dayofweek(date) IN (0, 6) AS weekend, CAST(date - INTERVAL 3 MONTH AS DATE) AS fdate FROM days)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(day(date) AS SMALLINT) AS day,
       CAST(weekofyear(date) AS SMALLINT) AS week, CAST(month(date) AS SMALLINT) AS month,
       CAST(quarter(date) AS SMALLINT) AS quarter, CAST(year(date) AS SMALLINT) AS year,
       CAST(year(fdate) AS SMALLINT) AS fiscal_year, CAST(quarter(fdate) AS SMALLINT) AS fiscal_quarter,
       weekend AS is_weekend_flag, NOT weekend AND NOT holiday AS business_day_flag, holiday AS holiday_flag
FROM f
"""

LOAD_SLV_AIRCRAFT_SQL = LOAD_DIM_AIRCRAFT_SQL.split("v AS (", 1)[0].rstrip().rstrip(",") + f"""
SELECT tail AS tail_number, aircraft_type, manufacturer, serial_number, delivery_date, retirement_date,
       op_code AS operator_airline_code, registry_country, snapshot_date, reason IS NULL AS dq_valid_flag,
       reason AS dq_reject_reason
FROM (SELECT typed.*, {_reasons(("deliv IS NOT NULL AND delivery_date IS NULL", "unparsable delivery date"),
                                ("retire IS NOT NULL AND retirement_date IS NULL", "unparsable retirement date"),
                                ("op_raw IS NOT NULL AND op_code IS NULL", "unknown operator"))} AS reason
      FROM typed WHERE snapshot_date = (SELECT max(snapshot_date) FROM aircraft_registry))
"""

SCD2_INTEGRITY_REPORT_SQL = f"""
WITH v AS (
  SELECT tail_number, effective_start_date AS s, coalesce(effective_end_date, DATE '9999-12-31') AS e,
         is_current_flag FROM ({LOAD_DIM_AIRCRAFT_SQL})),
w AS (
  SELECT *, max(e) OVER (PARTITION BY tail_number ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS pmax,
         lag(e) OVER (PARTITION BY tail_number ORDER BY s, e) AS prev FROM v),
g AS (
  SELECT tail_number, count(*) FILTER (WHERE pmax IS NOT NULL AND s <= pmax) AS n_over,
         count(*) FILTER (WHERE prev IS NOT NULL AND s - prev > 1) AS n_gaps,
         count(*) FILTER (WHERE is_current_flag) AS n_cur FROM w GROUP BY 1)
SELECT tail_number, CAST(n_over AS BIGINT) AS "overlaps", CAST(n_gaps AS BIGINT) AS gaps,
       CAST(n_cur AS BIGINT) AS current_rows
FROM g WHERE n_over > 0 OR n_gaps > 0 OR n_cur <> 1
"""

DEDUP_TIE_REPORT_SQL = _SLV_FLIGHTS + """
, sd AS (SELECT DISTINCT * FROM flight_schedule),
st AS (
  SELECT 'flight_schedule' AS source, schedule_id AS key_value, count(*) AS tied_rows
  FROM sd WHERE received_at = (SELECT max(received_at) FROM sd s2 WHERE s2.schedule_id = sd.schedule_id)
  GROUP BY schedule_id HAVING count(*) > 1),
fd AS (SELECT DISTINCT * FROM slv WHERE dq_valid_flag),
ft AS (
  SELECT 'slv_flight_operations' AS source, flight_id AS key_value, count(*) AS tied_rows
  FROM fd WHERE updated_ts = (SELECT max(updated_ts) FROM fd f2 WHERE f2.flight_id = fd.flight_id)
  GROUP BY flight_id HAVING count(*) > 1)
SELECT source, key_value, CAST(tied_rows AS BIGINT) AS tied_rows FROM st
UNION ALL SELECT source, key_value, CAST(tied_rows AS BIGINT) FROM ft
"""


DUPLICATE_KEY_REPORT_SQL = _FACT_FLIGHTS + """
, chk AS (
  SELECT 'dim_airline.airline_code' AS check_name, coalesce(airline_code, '') AS key_value, count(*) AS n
    FROM dal GROUP BY airline_code
  UNION ALL SELECT 'dim_airport.airport_code', coalesce(airport_code, ''), count(*) FROM dap GROUP BY airport_code
  UNION ALL SELECT 'dim_route.route_id', coalesce(route_id, ''), count(*) FROM drt GROUP BY route_id
  UNION ALL SELECT 'dim_aircraft.tail_number', coalesce(tail_number, ''), count(*) FROM dac WHERE is_current_flag
    GROUP BY tail_number
  UNION ALL SELECT 'fact_flight_operations.flight_id', coalesce(flight_id, ''), count(*) FROM fact GROUP BY flight_id
  UNION ALL SELECT 'fact_flight_operations.schedule_id+date_key',
                   coalesce(schedule_id, '') || '|' || coalesce(CAST(date_key AS VARCHAR), ''), count(*)
    FROM fact GROUP BY schedule_id, date_key)
SELECT check_name, key_value, CAST(n AS BIGINT) AS row_count FROM chk WHERE n > 1
"""

ORPHAN_KEY_REPORT_SQL = _with(_with(_with(_with(_SLV_FLIGHTS, "s_route", LOAD_SLV_ROUTE_SQL), "s_ev",
                                            LOAD_SLV_FLIGHT_EVENTS_SQL), "s_mnt", LOAD_SLV_AIRCRAFT_MAINTENANCE_SQL),
                              "s_et", LOAD_SLV_EVENT_TYPE_SQL) + """
, tails AS (SELECT DISTINCT nullif(upper(replace(trim(tail_number), '-', '')), '') AS t FROM aircraft_registry),
rel AS (
  SELECT 'slv_route.origin_airport_code->slv_airport.airport_code' AS relation, origin_airport_code AS v
    FROM s_route WHERE origin_airport_code NOT IN (SELECT airport_code FROM apt WHERE airport_code IS NOT NULL)
  UNION ALL SELECT 'slv_route.destination_airport_code->slv_airport.airport_code', destination_airport_code
    FROM s_route WHERE destination_airport_code NOT IN (SELECT airport_code FROM apt WHERE airport_code IS NOT NULL)
  UNION ALL SELECT 'slv_flight_operations.carrier_code->slv_airline.airline_code', carrier_code
    FROM slv WHERE carrier_code NOT IN (SELECT airline_code FROM air WHERE airline_code IS NOT NULL)
  UNION ALL SELECT 'slv_flight_operations.origin_airport_code->slv_airport.airport_code', origin_airport_code
    FROM slv WHERE origin_airport_code NOT IN (SELECT airport_code FROM apt WHERE airport_code IS NOT NULL)
  UNION ALL SELECT 'slv_flight_operations.destination_airport_code->slv_airport.airport_code',
                   destination_airport_code
    FROM slv WHERE destination_airport_code NOT IN (SELECT airport_code FROM apt WHERE airport_code IS NOT NULL)
  UNION ALL SELECT 'slv_flight_operations.route_id->slv_route.route_id', route_id
    FROM slv WHERE route_id NOT IN (SELECT route_id FROM s_route WHERE route_id IS NOT NULL)
  UNION ALL SELECT 'slv_flight_operations.tail_number->slv_aircraft.tail_number', tail_number
    FROM slv WHERE tail_number NOT IN (SELECT t FROM tails WHERE t IS NOT NULL)
  UNION ALL SELECT 'slv_flight_events.flight_id->slv_flight_operations.flight_id', flight_id
    FROM s_ev WHERE flight_id NOT IN (SELECT flight_id FROM slv WHERE flight_id IS NOT NULL)
  UNION ALL SELECT 'slv_flight_events.event_type_code->slv_event_type.event_type_code', event_type_code
    FROM s_ev WHERE event_type_code NOT IN (SELECT event_type_code FROM s_et WHERE event_type_code IS NOT NULL)
  UNION ALL SELECT 'slv_aircraft_maintenance.tail_number->slv_aircraft.tail_number', tail_number
    FROM s_mnt WHERE tail_number NOT IN (SELECT t FROM tails WHERE t IS NOT NULL)
  UNION ALL SELECT 'mro_lines.work_order_id->mro_work_orders.work_order_id', work_order_id
    FROM mro_lines WHERE work_order_id NOT IN (SELECT work_order_id FROM mro_work_orders
                                               WHERE work_order_id IS NOT NULL))
SELECT relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT v) AS BIGINT) AS orphan_values
FROM rel WHERE v IS NOT NULL GROUP BY relation
"""

SILVER_REJECT_SUMMARY_SQL = f"""
WITH t AS (
  SELECT 'slv_airline' AS table_name, dq_valid_flag FROM ({LOAD_SLV_AIRLINE_SQL})
  UNION ALL SELECT 'slv_airport', dq_valid_flag FROM ({LOAD_SLV_AIRPORT_SQL})
  UNION ALL SELECT 'slv_route', dq_valid_flag FROM ({LOAD_SLV_ROUTE_SQL})
  UNION ALL SELECT 'slv_event_type', dq_valid_flag FROM ({LOAD_SLV_EVENT_TYPE_SQL})
  UNION ALL SELECT 'slv_aircraft', dq_valid_flag FROM ({LOAD_SLV_AIRCRAFT_SQL})
  UNION ALL SELECT 'slv_flight_operations', dq_valid_flag FROM ({LOAD_SLV_FLIGHT_OPERATIONS_SQL})
  UNION ALL SELECT 'slv_flight_events', dq_valid_flag FROM ({LOAD_SLV_FLIGHT_EVENTS_SQL})
  UNION ALL SELECT 'slv_aircraft_maintenance', dq_valid_flag FROM ({LOAD_SLV_AIRCRAFT_MAINTENANCE_SQL})
  UNION ALL SELECT 'slv_flight_history', dq_valid_flag FROM ({LOAD_SLV_FLIGHT_HISTORY_SQL})),
q AS (
  SELECT 'slv_flight_events' AS table_name, count(*) AS n FROM (
    SELECT arg_min(payload, (published_at, payload)) AS payload FROM flight_messages GROUP BY message_id)
    WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  UNION ALL SELECT 'slv_flight_history', count(*) FROM flight_history_archive
    WHERE coalesce(try_strptime(trim(flight_date), '%Y-%m-%d'), try_strptime(trim(flight_date), '%m/%d/%Y')) IS NULL)
SELECT t.table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE NOT dq_valid_flag) AS BIGINT) AS invalid_rows,
       CAST(coalesce(max(q.n), 0) AS BIGINT) AS quarantined_rows
FROM t LEFT JOIN q ON t.table_name = q.table_name GROUP BY t.table_name
"""


_R1, _R2 = "TIMESTAMP '2024-04-01 02:00:00'", "TIMESTAMP '2024-04-02 02:00:00'"


def _cut(sql: str, until: str = "2024-02-15 00:00:00") -> str:
    """The same statement over the feed rows received up to ``until`` (the feeds that arrive over time)."""
    import re

    for feed in ("flight_schedule", "ooooi_feed", "tracking_feed", "mro_work_orders"):
        sql = re.sub(rf"\bFROM {feed}\b",
                     f"FROM (SELECT * FROM {feed} WHERE received_at <= TIMESTAMP '{until}') AS {feed}", sql)
    return sql


# Batch 1 over the early cut at R1, then batch 2 over all rows at R2, into one flight fact.
_REVISION = f"""
WITH b1 AS (SELECT * FROM ({_cut(LOAD_FACT_FLIGHT_OPERATIONS_SQL)})),
b2 AS (SELECT * FROM ({LOAD_FACT_FLIGHT_OPERATIONS_SQL})),
top AS (SELECT coalesce(max(flight_key), 0) AS mk FROM b1),
newcomers AS (
  SELECT b2.*, (SELECT mk FROM top) + row_number() OVER (ORDER BY date_key, flight_id) AS k FROM b2
  WHERE flight_id NOT IN (SELECT flight_id FROM b1)),
target AS (
  SELECT b1.flight_key, b2.flight_id, b2.delay_minutes, b2.cancelled_flag, b2.actual_departure_ts,
         {_R1} AS dw_created_ts, {_R2} AS dw_updated_ts
  FROM b2 JOIN b1 ON b2.flight_id = b1.flight_id
  UNION ALL
  SELECT CAST(k AS BIGINT), flight_id, delay_minutes, cancelled_flag, actual_departure_ts, {_R2}, {_R2} FROM newcomers
  UNION ALL
  SELECT flight_key, flight_id, delay_minutes, cancelled_flag, actual_departure_ts, {_R1}, {_R1} FROM b1
  WHERE flight_id NOT IN (SELECT flight_id FROM b2))
"""

REVISION_BATCH_UPSERT_SQL = _REVISION + "SELECT * FROM target"

RELINK_LATE_EVENTS_SQL = _REVISION + f"""
, ev AS (SELECT * FROM ({LOAD_SLV_FLIGHT_EVENTS_SQL}) WHERE dq_valid_flag)
SELECT ev.event_id, b1.flight_key AS stored_flight_key, target.flight_key,
       b1.flight_key IS NULL AND target.flight_key IS NOT NULL AS linked_late
FROM ev LEFT JOIN b1 ON ev.flight_id = b1.flight_id LEFT JOIN target ON ev.flight_id = target.flight_id
"""

REFRESH_ROUTE_PERFORMANCE_DATES_SQL = f"""
WITH old AS (SELECT * FROM ({_cut(LOAD_FACT_ROUTE_PERFORMANCE_SQL)})),
top AS (SELECT coalesce(max(route_perf_key), 0) AS mk FROM old),
fresh AS (SELECT * FROM ({LOAD_FACT_ROUTE_PERFORMANCE_SQL}) WHERE date_key BETWEEN 20240210 AND 20240214)
SELECT route_perf_key, route_id, date_key, flight_count, delay_count, cancel_count, avg_delay_minutes, otp_percentage,
       dw_updated_ts
FROM old WHERE date_key NOT BETWEEN 20240210 AND 20240214
UNION ALL
SELECT CAST((SELECT mk FROM top) + row_number() OVER (ORDER BY date_key, route_id) AS BIGINT), route_id, date_key,
       flight_count, delay_count, cancel_count, avg_delay_minutes, otp_percentage, {_R2}
FROM fresh
"""


REFRESH_UTILIZATION_DATES_SQL = f"""
WITH old AS (SELECT * FROM ({_cut(LOAD_FACT_AIRCRAFT_UTILIZATION_SQL)})),
full_rows AS (SELECT * FROM ({LOAD_FACT_AIRCRAFT_UTILIZATION_SQL}))
SELECT tail_number, date_key, flight_count, utilization_hours, maintenance_hours, ground_hours, available_hours
FROM old WHERE date_key NOT BETWEEN 20240210 AND 20240214
UNION ALL
SELECT tail_number, date_key, flight_count, utilization_hours, maintenance_hours, ground_hours, available_hours
FROM full_rows WHERE date_key BETWEEN 20240210 AND 20240214
"""


def _schedule_mode(sql: str) -> str:
    """The flight fact statement in schedule-key mode: one row per coalesce(schedule_id, flight_id), keys ranked by
    (date_key, schedule_id, flight_id)."""
    old_dedup = """PARTITION BY flight_id ORDER BY updated_ts DESC NULLS LAST,
                                              schedule_id DESC NULLS LAST"""
    new_dedup = """PARTITION BY coalesce(schedule_id, flight_id) ORDER BY updated_ts DESC NULLS LAST,
                                              flight_id DESC NULLS LAST"""
    old_key = "row_number() OVER (ORDER BY date_key, flight_id) AS BIGINT) AS flight_key"
    new_key = ("row_number() OVER (ORDER BY date_key, schedule_id NULLS FIRST, flight_id NULLS FIRST) AS BIGINT)"
               " AS flight_key")
    assert old_dedup in sql and old_key in sql
    return sql.replace(old_dedup, new_dedup).replace(old_key, new_key)


# Match key of the schedule mode: the schedule id, else the five fallback values (NULL keys as -1, a NULL time as
# 1900-01-01) with the row's rank by flight id inside its fallback group.
def _changed_days(table: str, sql: str, member: str, values: str) -> str:
    """Days on which a daily fact over the early cut differs from the one over all rows."""
    return f"""
SELECT '{table}' AS table_name, coalesce(a.date_key, b.date_key) AS date_key,
       count(*) FILTER (WHERE a.date_key IS NULL) AS added_rows, count(*) FILTER (WHERE b.date_key IS NULL) AS removed_rows,
       count(*) FILTER (WHERE a.v IS DISTINCT FROM b.v AND a.date_key IS NOT NULL AND b.date_key IS NOT NULL) AS changed_rows,
       CAST(coalesce(sum(a.flight_count), 0) AS BIGINT) AS flights_before,
       CAST(coalesce(sum(b.flight_count), 0) AS BIGINT) AS flights_after
FROM (SELECT coalesce({member}, '') AS m, date_key, flight_count, row({values}) AS v FROM ({_cut(sql)})) a
FULL JOIN (SELECT coalesce({member}, '') AS m, date_key, flight_count, row({values}) AS v FROM ({sql})) b
  ON a.m = b.m AND a.date_key = b.date_key
GROUP BY 2 HAVING count(*) FILTER (WHERE a.v IS DISTINCT FROM b.v OR a.date_key IS NULL OR b.date_key IS NULL) > 0
"""


RESTATE_LATE_DAYS_SQL = _changed_days(
    "fact_route_performance", LOAD_FACT_ROUTE_PERFORMANCE_SQL, "route_id",
    "route_key, flight_count, delay_count, cancel_count, avg_delay_minutes, otp_percentage",
) + " UNION ALL " + _changed_days(
    "fact_aircraft_utilization", LOAD_FACT_AIRCRAFT_UTILIZATION_SQL, "tail_number",
    "aircraft_key, operator_airline_key, flight_count, utilization_hours, ground_hours, maintenance_hours, available_hours, "
    "total_labor_hours, total_parts_used, total_discrepancies, average_delay_minutes")

RETENTION_ACROSS_NIGHTLY_RUNS_SQL = f"""
WITH b1 AS (SELECT * FROM ({_cut(LOAD_FACT_FLIGHT_OPERATIONS_SQL)})),
b2 AS (SELECT * FROM ({LOAD_FACT_FLIGHT_OPERATIONS_SQL}) WHERE date_key >= 20240201),
kept AS (
  SELECT coalesce(b2.flight_id, b1.flight_id) AS flight_id, b1.flight_key AS old_key,
         coalesce(b2.date_key, b1.date_key) AS date_key,
         CASE WHEN b2.flight_id IS NULL THEN b1.delay_minutes ELSE b2.delay_minutes END AS delay_minutes,
         coalesce(b2.cancelled_flag, b1.cancelled_flag) AS cancelled_flag,
         CASE WHEN b2.flight_id IS NULL THEN b1.airline_key ELSE b2.airline_key END AS airline_key,
         CASE WHEN b2.flight_id IS NULL THEN b1.route_key ELSE b2.route_key END AS route_key
  FROM b2 FULL JOIN (SELECT * FROM b1 WHERE date_key >= 20240201) b1 ON b2.flight_id = b1.flight_id),
keyed AS (
  SELECT *, CAST(coalesce(old_key, (SELECT coalesce(max(flight_key), 0) FROM b1)
                 + row_number() OVER (PARTITION BY old_key IS NULL ORDER BY date_key, flight_id)) AS BIGINT) AS flight_key
  FROM kept),
archive AS (
  SELECT airline_key, route_key, date_key, count(*) AS n FROM ({LOAD_FACT_FLIGHT_HISTORY_SQL}) GROUP BY ALL),
single AS (SELECT airline_key, route_key, date_key FROM keyed GROUP BY ALL HAVING count(*) = 1)
SELECT flight_id, flight_key, date_key, delay_minutes, cancelled_flag,
       CAST(CASE WHEN single.date_key IS NOT NULL THEN coalesce(archive.n, 0) ELSE 0 END AS BIGINT) AS archive_rows
FROM keyed LEFT JOIN single USING (airline_key, route_key, date_key) LEFT JOIN archive USING (airline_key, route_key, date_key)
"""


def _bridged(dimension: str, fact: str, silver: str, dim: str, natural: str, key: str, attributes: list[str]) -> str:
    """Members of a dimension without natural key for each natural key that a fact carries."""
    same = " AND ".join(f"d.{a} IS NOT DISTINCT FROM s.{a}" for a in attributes)
    return f"""
SELECT '{dimension}' AS dimension_name, f.{natural} AS natural_key, any_value(f.n) AS fact_rows,
       count(d.{key}) AS candidates, CASE WHEN count(d.{key}) = 1 THEN min(d.{key}) END AS member_key
FROM (SELECT {natural}, count(*) AS n FROM ({fact}) WHERE dq_valid_flag AND {natural} IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT * FROM ({silver}) WHERE dq_valid_flag) s ON f.{natural} = s.{natural}
LEFT JOIN ({dim}) d ON s.{natural} IS NOT NULL AND {same}
GROUP BY f.{natural}
"""


LOAD_FACTS_THROUGH_SILVER_KEYS_SQL = " UNION ALL ".join([
    _bridged("dim_customer", LOAD_SLV_SUBSCRIPTION_SQL, LOAD_SLV_CUSTOMER_SQL, LOAD_DIM_CUSTOMER_SQL, "customer_id",
             "customer_key", ["customer_name", "customer_type", "country", "segment", "active_flag"]),
    _bridged("dim_data_product", LOAD_SLV_SUBSCRIPTION_SQL, LOAD_SLV_DATA_PRODUCT_SQL, LOAD_DIM_DATA_PRODUCT_SQL,
             "product_code", "product_key", ["product_name", "domain", "delivery_type", "active_flag"]),
    _bridged("dim_event_type", LOAD_SLV_FLIGHT_EVENTS_SQL, LOAD_SLV_EVENT_TYPE_SQL, LOAD_DIM_EVENT_TYPE_SQL,
             "event_type_code", "event_type_key", ["event_type_name", "event_category", "description"])])

ARCHIVED_CURRENT_FLIGHTS_SQL = f"""
SELECT flight_date, route_id, count(*) AS archive_rows FROM ({LOAD_SLV_FLIGHT_HISTORY_SQL}) h
WHERE dq_valid_flag AND EXISTS (
  SELECT 1 FROM ({LATEST_SCHEDULE_LEGS_SQL}) l
  WHERE l.flight_date >= DATE '2024-01-01' AND l.flight_date = h.flight_date AND l.carrier_code = h.carrier_code
    AND l.origin || '-' || l.destination = h.route_id)
GROUP BY ALL
"""

STREAM_FLIGHT_ACTUALS_SQL = f"""
SELECT flight_key, flight_id, actual_departure_ts, actual_arrival_ts, delay_minutes, taxi_out_minutes, taxi_in_minutes,
       block_hours
FROM ({LOAD_FACT_FLIGHT_OPERATIONS_SQL})
"""

_SCHEDULE_MATCH = """CASE WHEN schedule_id IS NOT NULL THEN 'S|' || schedule_id ELSE 'F|' ||
  concat_ws('|', coalesce(date_key, -1), coalesce(airline_key, -1), coalesce(origin_airport_key, -1),
            coalesce(destination_airport_key, -1), strftime(coalesce(scheduled_departure_ts,
            TIMESTAMP '1900-01-01 00:00:00'), '%Y-%m-%d %H:%M:%S'),
            row_number() OVER (PARTITION BY schedule_id IS NULL, coalesce(date_key, -1), coalesce(airline_key, -1),
              coalesce(origin_airport_key, -1), coalesce(destination_airport_key, -1),
              coalesce(scheduled_departure_ts, TIMESTAMP '1900-01-01 00:00:00') ORDER BY flight_id NULLS FIRST)) END"""

UPSERT_FLIGHTS_SCHEDULE_KEY_SQL = f"""
WITH b1 AS (SELECT *, {_SCHEDULE_MATCH} AS mk FROM ({_schedule_mode(_cut(LOAD_FACT_FLIGHT_OPERATIONS_SQL))})),
b2 AS (SELECT *, {_SCHEDULE_MATCH} AS mk FROM ({_schedule_mode(LOAD_FACT_FLIGHT_OPERATIONS_SQL)})),
top AS (SELECT coalesce(max(flight_key), 0) AS mk FROM b1),
newcomers AS (
  SELECT b2.*, (SELECT mk FROM top) + row_number() OVER (ORDER BY date_key, schedule_id NULLS FIRST,
                                                                   flight_id NULLS FIRST) AS k
  FROM b2 WHERE mk NOT IN (SELECT mk FROM b1))
SELECT b1.flight_key, b2.schedule_id, b2.flight_id, b2.date_key, b2.delay_minutes, {_R1} AS dw_created_ts,
       {_R2} AS dw_updated_ts
FROM b2 JOIN b1 ON b2.mk = b1.mk
UNION ALL
SELECT CAST(k AS BIGINT), schedule_id, flight_id, date_key, delay_minutes, {_R2}, {_R2} FROM newcomers
UNION ALL
SELECT flight_key, schedule_id, flight_id, date_key, delay_minutes, {_R1}, {_R1} FROM b1
WHERE mk NOT IN (SELECT mk FROM b2)
"""


FACT_FLIGHT_TEST_SUITE_SQL = _with(_with(_FACT_FLIGHTS, "ddate", LOAD_DIM_DATE_SQL), "ties",
                                   DEDUP_TIE_REPORT_SQL) + """
, inv AS (SELECT flight_id, schedule_id FROM slv WHERE NOT coalesce(dq_valid_flag, false)),
by_id AS (SELECT fact.*, dd.carrier_code, dd.route_id, dd.origin_airport_code, dd.destination_airport_code
          FROM fact LEFT JOIN dd ON fact.flight_id = dd.flight_id),
ver AS (SELECT aircraft_key AS vk, effective_start_date AS vs, coalesce(effective_end_date, DATE '9999-12-31') AS ve
        FROM dac),
misses AS (
  SELECT dd.flight_id FROM dd WHERE dd.tail_number IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dac WHERE dac.tail_number = dd.tail_number AND dd.flight_date >= dac.effective_start_date
                        AND dd.flight_date <= coalesce(dac.effective_end_date, DATE '9999-12-31'))),
cases AS (
  SELECT 'TC001' AS case_id, 0 AS v  -- the gated load never publishes while a row is invalid
  UNION ALL SELECT 'TC002', (SELECT count(*) FROM fact WHERE EXISTS (SELECT 1 FROM inv WHERE fact.flight_id =
            inv.flight_id AND fact.schedule_id IS NOT DISTINCT FROM inv.schedule_id))
  UNION ALL SELECT 'TC003', (SELECT count(*) FROM (SELECT flight_id FROM fact GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'TC004', (SELECT count(*) FROM ties WHERE source = 'slv_flight_operations')
  UNION ALL SELECT 'TC005', (SELECT count(*) FROM fact WHERE date_key IS NOT NULL
                             AND date_key NOT IN (SELECT date_key FROM ddate))
  UNION ALL SELECT 'TC006', (SELECT count(*) FROM fact WHERE date_key IS NULL)
  UNION ALL SELECT 'TC007', (SELECT count(*) FROM by_id WHERE airline_key IS NULL
                             AND carrier_code IN (SELECT airline_code FROM dal))
  UNION ALL SELECT 'TC008', (SELECT count(*) FROM fact WHERE airline_key IS NULL)
  UNION ALL SELECT 'TC009', (SELECT count(*) FROM by_id WHERE route_key IS NULL
                             AND route_id IN (SELECT route_id FROM drt))
  UNION ALL SELECT 'TC010', (SELECT count(*) FROM by_id WHERE origin_airport_key IS NULL
                             AND origin_airport_code IN (SELECT airport_code FROM dap))
  UNION ALL SELECT 'TC011', (SELECT count(*) FROM by_id WHERE destination_airport_key IS NULL
                             AND destination_airport_code IN (SELECT airport_code FROM dap))
  UNION ALL SELECT 'TC012', (SELECT count(*) FROM fact WHERE origin_airport_key IS NULL
                             OR destination_airport_key IS NULL)
  UNION ALL SELECT 'TC013', (SELECT count(*) FROM fact LEFT JOIN ver ON fact.aircraft_key = ver.vk
                             WHERE fact.aircraft_key IS NOT NULL AND (ver.vs IS NULL
                               OR strptime(CAST(fact.date_key AS VARCHAR), '%Y%m%d')::DATE NOT BETWEEN ver.vs AND ver.ve))
  UNION ALL SELECT 'TC014', (SELECT count(*) FROM misses)
  UNION ALL SELECT 'TC015', (SELECT count(*) FROM (SELECT schedule_id, date_key FROM fact WHERE schedule_id IS NOT NULL
                                                 GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'TC016', (SELECT count(*) FROM fact WHERE schedule_id IS NULL OR date_key IS NULL))
SELECT case_id, CAST(v AS BIGINT) AS violations, CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM cases
"""


GATED_FLIGHT_LOAD_FAILURE_SQL = f"""
WITH v AS ({DQ_GATE_VERDICT_SQL}), f AS (SELECT count(*) AS n FROM ({LOAD_FACT_FLIGHT_OPERATIONS_SQL}))
SELECT 'RUNNING' AS status, CAST(NULL AS BIGINT) AS rows_inserted, CAST(NULL AS BIGINT) AS rows_updated,
       CAST(NULL AS VARCHAR) AS error_message FROM v
UNION ALL
SELECT 'FAILED', NULL, NULL, 'QualityGateError: quality gate failed: ' || CAST(invalid_rows AS VARCHAR) || ' of '
       || CAST(total_rows AS VARCHAR) || ' source rows are not flagged valid' FROM v WHERE invalid_rows > 0
UNION ALL
SELECT 'SUCCESS', (SELECT n FROM f), 0, NULL FROM v WHERE invalid_rows = 0
"""


_FLOWN = f"""
WITH fl AS ({LOAD_SLV_FLIGHT_OPERATIONS_SQL}),
flown AS (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM fl
          WHERE dq_valid_flag AND NOT cancelled_flag)
"""

ROUTE_BLOCK_TIME_DRIFT_SQL = _FLOWN + f""", per AS (
  SELECT route_id, month, count(*) AS legs,
         CAST(sum(epoch(scheduled_arrival_ts) - epoch(scheduled_departure_ts)) AS HUGEINT) AS planned,
         CAST(sum(epoch(actual_arrival_ts) - epoch(actual_departure_ts)) AS HUGEINT) AS real
  FROM flown WHERE scheduled_arrival_ts IS NOT NULL AND scheduled_departure_ts IS NOT NULL
    AND actual_arrival_ts IS NOT NULL AND actual_departure_ts IS NOT NULL GROUP BY ALL)
SELECT a.route_id, a.month, a.legs, {_half_up('a.planned', 'a.legs * 60', 2, 12)} AS avg_scheduled_minutes,
       {_half_up('a.real', 'a.legs * 60', 2, 12)} AS avg_actual_minutes,
       {_half_up('a.planned - a.real', 'a.legs * 60', 2, 12)} AS padding_minutes,
       {_half_up('(a.planned - a.real) * b.legs - (b.planned - b.real) * a.legs', 'a.legs * b.legs * 60', 2, 12)}
         AS drift_minutes
FROM per a LEFT JOIN per b ON a.route_id = b.route_id
  AND b.month = (SELECT max(c.month) FROM per c WHERE c.route_id = a.route_id AND c.month < a.month)
"""

UNMAPPED_FLOWN_ROUTES_SQL = f"""
WITH fl AS ({LOAD_SLV_FLIGHT_OPERATIONS_SQL}), rt AS ({LOAD_SLV_ROUTE_SQL})
SELECT route_id, CASE WHEN route_id IN (SELECT route_id FROM rt) THEN 'REJECTED' ELSE 'MISSING' END AS reason,
       count(*) AS legs, count(DISTINCT carrier_code) AS carriers, min(flight_date) AS first_date,
       max(flight_date) AS last_date
FROM fl WHERE NOT cancelled_flag AND route_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rt WHERE rt.route_id = fl.route_id AND rt.dq_valid_flag)
GROUP BY route_id
"""

KNOCK_ON_DELAY_MONTHLY_SQL = _FLOWN + f""", legs AS (
  SELECT *, row_number() OVER (PARTITION BY tail_number, flight_date ORDER BY actual_departure_ts, schedule_id) AS n
  FROM flown WHERE tail_number IS NOT NULL AND actual_departure_ts IS NOT NULL AND delay_minutes IS NOT NULL),
pairs AS (
  SELECT a.carrier_code, a.month, a.delay_minutes,
         least(a.delay_minutes, greatest(0, coalesce(
           CAST(trunc((epoch(b.actual_arrival_ts) - epoch(b.scheduled_arrival_ts)) / 60) AS INT), 0))) AS inherited
  FROM legs a LEFT JOIN legs b ON a.tail_number = b.tail_number AND a.flight_date = b.flight_date AND a.n = b.n + 1
    AND b.destination_airport_code = a.origin_airport_code
  WHERE a.delay_minutes > 15)
SELECT carrier_code, month, count(*) AS delayed_legs, count(*) FILTER (inherited > 0) AS knock_on_legs,
       CAST(sum(delay_minutes) AS BIGINT) AS total_minutes, CAST(sum(inherited) AS BIGINT) AS inherited_minutes,
       {_half_up('sum(inherited) * 100', 'sum(delay_minutes)', 2, 5)} AS inherited_pct
FROM pairs GROUP BY ALL
"""

FLEET_RELIABILITY_MONTHLY_SQL = _FLOWN + f""", ac AS ({LOAD_DIM_AIRCRAFT_SQL}),
mt AS ({LOAD_SLV_AIRCRAFT_MAINTENANCE_SQL}),
rows AS (
  SELECT tail_number, flight_date AS day, 1 AS legs, block_hours AS flown, 0 AS orders, 0 AS aog, 0 AS found, 0 AS labor
  FROM flown WHERE tail_number IS NOT NULL
  UNION ALL SELECT tail_number, CAST(maintenance_start_ts AS DATE), 0, 0, 1,
         CASE WHEN upper(trim(maintenance_type)) = 'AOG' THEN 1 ELSE 0 END, discrepancy_count, total_labor_hours
  FROM mt WHERE dq_valid_flag),
typed AS (
  SELECT (SELECT max(aircraft_type) FROM ac WHERE ac.tail_number = rows.tail_number AND day BETWEEN
          effective_start_date AND coalesce(effective_end_date, DATE '9999-12-31')) AS aircraft_type,
         CAST(date_trunc('month', day) AS DATE) AS month, * EXCLUDE (tail_number, day) FROM rows)
SELECT aircraft_type, month, CAST(sum(legs) AS BIGINT) AS legs,
       CAST(coalesce(sum(flown), 0) AS DECIMAL(16,2)) AS flown_hours, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(aog) AS BIGINT) AS aog_orders, CAST(coalesce(sum(found), 0) AS BIGINT) AS discrepancies,
       CAST(coalesce(sum(labor), 0) AS DECIMAL(16,2)) AS labor_hours,
       {_half_up('sum(aog) * 1000', 'sum(legs)', 2, 16)} AS aog_per_1000_legs,
       {_half_up('coalesce(sum(labor), 0) * 100', 'coalesce(sum(flown), 0) * 100', 2, 16)} AS labor_per_flown_hour
FROM typed GROUP BY aircraft_type, month
"""

DAY_TYPE_PERFORMANCE_SQL = f"""
WITH h AS (
  SELECT *, CASE WHEN flight_date IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) THEN 'HOLIDAY'
                 WHEN isodow(flight_date) >= 6 THEN 'WEEKEND' ELSE 'BUSINESS' END AS day_type
  FROM ({LOAD_SLV_FLIGHT_HISTORY_SQL}) WHERE dq_valid_flag)
SELECT CAST(year(flight_date) AS INT) AS year, day_type, count(DISTINCT flight_date) AS flying_days,
       count(*) AS flights, {_half_up('count(*)', 'count(DISTINCT flight_date)', 2, 12)} AS flights_per_day,
       count(*) FILTER (cancelled_flag) AS cancelled, count(*) FILTER (delay_minutes > 15) AS delayed,
       {_half_up('sum(load_factor)', 'count(load_factor)', 2, 5)} AS avg_load_factor
FROM h GROUP BY 1, 2
"""

ROUTE_DELAY_VS_ARCHIVE_SQL = _FLOWN + f""", now AS (
  SELECT route_id, CAST(month(flight_date) AS INT) AS m, count(*) AS n, count(*) FILTER (delay_minutes > 15) AS late
  FROM flown WHERE delay_minutes IS NOT NULL GROUP BY ALL),
old AS (
  SELECT route_id, CAST(month(flight_date) AS INT) AS m, count(*) AS n, count(*) FILTER (delay_minutes > 15) AS late
  FROM ({LOAD_SLV_FLIGHT_HISTORY_SQL}) WHERE dq_valid_flag AND NOT cancelled_flag AND delay_minutes IS NOT NULL
    AND flight_date < (SELECT min(flight_date) FROM flown WHERE delay_minutes IS NOT NULL) GROUP BY ALL)
SELECT now.route_id, now.m AS month_of_year, now.n AS legs, {_half_up('now.late * 100', 'now.n', 2, 5)} AS delayed_pct,
       coalesce(old.n, 0) AS archive_legs, {_half_up('old.late * 100', 'old.n', 2, 5)} AS archive_delayed_pct,
       {_half_up('(now.late * old.n - old.late * now.n) * 100', 'now.n * old.n', 2, 5)} AS change_points
FROM now LEFT JOIN old ON now.route_id = old.route_id AND now.m = old.m
"""

SUBSCRIPTION_MOVEMENT_MONTHLY_SQL = _SLV_SUBSCRIPTION + f""", s2 AS (
  SELECT * FROM slv WHERE dq_valid_flag AND start_date IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('month', min(start_date)) FROM s2),
    (SELECT date_trunc('month', greatest(max(start_date), max(end_date))) FROM s2), INTERVAL 1 MONTH)) AS DATE) AS month),
per AS (
  SELECT subscription_tier, month, count(*) FILTER (date_trunc('month', start_date) = month) AS started,
         count(*) FILTER (date_trunc('month', end_date) = month) AS ended,
         count(*) FILTER (start_date <= last_day(month) AND (end_date IS NULL OR end_date > last_day(month))) AS active
  FROM s2 CROSS JOIN months GROUP BY ALL)
SELECT subscription_tier, month, started, ended, active AS active_at_end,
       {_half_up('ended * 100', 'active + ended', 2, 5)} AS churn_pct FROM per
"""

SCHEDULE_CHANGE_HISTORY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY received_at, scheduled_departure NULLS FIRST,
           scheduled_arrival NULLS FIRST, cancelled NULLS FIRST, diverted NULLS FIRST, tail_number NULLS FIRST,
           carrier_code NULLS FIRST, flight_number NULLS FIRST, origin NULLS FIRST, destination NULLS FIRST) AS n,
         coalesce(try_strptime(trim(scheduled_departure), '%Y-%m-%dT%H:%M:%SZ'),
                  try_strptime(trim(scheduled_departure), '%Y-%m-%d %H:%M')) AS dep,
         coalesce(upper(trim(cancelled)) IN ('Y', 'TRUE'), false) AS off,
         nullif(upper(replace(trim(tail_number), '-', '')), '') AS tail
  FROM (SELECT DISTINCT * FROM flight_schedule))
SELECT a.schedule_id, CAST(a.n AS INT) AS version_no, a.received_at AS valid_from, z.received_at AS valid_to,
       z.n IS NULL AS is_current, CAST(trunc((epoch(a.dep) - epoch(b.dep)) / 60) AS BIGINT) AS retimed_minutes,
       CASE WHEN a.off AND NOT b.off THEN 'CANCELLED' WHEN b.off AND NOT a.off THEN 'REINSTATED' END AS status_change,
       b.n IS NOT NULL AND a.tail IS DISTINCT FROM b.tail AS tail_changed
FROM v a LEFT JOIN v b ON a.schedule_id = b.schedule_id AND b.n = a.n - 1
         LEFT JOIN v z ON a.schedule_id = z.schedule_id AND z.n = a.n + 1
"""

PURGE_AGED_FLIGHTS_SQL = f"""
WITH f AS ({LOAD_FACT_FLIGHT_OPERATIONS_SQL}), e AS ({LOAD_FACT_FLIGHT_EVENTS_SQL}),
h AS ({LOAD_FACT_FLIGHT_HISTORY_SQL}), kept AS (SELECT flight_key, date_key FROM f WHERE date_key >= 20240201),
rows AS (
  SELECT 'fact_flight_operations' AS table_name, date_key, flight_key FROM kept
  UNION ALL SELECT 'fact_flight_events', date_key, flight_key FROM e
  UNION ALL SELECT 'fact_flight_history', date_key, flight_key FROM h)
SELECT table_name, date_key, count(*) AS row_count,
       count(*) FILTER (flight_key IN (SELECT flight_key FROM kept)) AS linked_rows
FROM rows GROUP BY ALL
"""


REFERENCE_SQL: dict[str, str] = {
    "latest_schedule_legs": LATEST_SCHEDULE_LEGS_SQL,
    "pivot_ooooi_milestones": PIVOT_OOOOI_MILESTONES_SQL,
    "load_slv_airline": LOAD_SLV_AIRLINE_SQL,
    "load_slv_event_type": LOAD_SLV_EVENT_TYPE_SQL,
    "load_slv_flight_history": LOAD_SLV_FLIGHT_HISTORY_SQL,
    "history_yearly_performance": HISTORY_YEARLY_PERFORMANCE_SQL,
    "history_route_load_factor": HISTORY_ROUTE_LOAD_FACTOR_SQL,
    "maintenance_by_station_monthly": MAINTENANCE_BY_STATION_MONTHLY_SQL,
    "load_slv_subscription": LOAD_SLV_SUBSCRIPTION_SQL,
    "active_subscriptions_by_product": ACTIVE_SUBSCRIPTIONS_BY_PRODUCT_SQL,
    "load_slv_customer": LOAD_SLV_CUSTOMER_SQL,
    "load_slv_data_product": LOAD_SLV_DATA_PRODUCT_SQL,
    "load_slv_flight_operations": LOAD_SLV_FLIGHT_OPERATIONS_SQL,
    "dq_gate_verdict": DQ_GATE_VERDICT_SQL,
    "airline_on_time_monthly": AIRLINE_ON_TIME_MONTHLY_SQL,
    "airport_departure_delays_daily": AIRPORT_DEPARTURE_DELAYS_DAILY_SQL,
    "taxi_times_by_airport_monthly": TAXI_TIMES_BY_AIRPORT_MONTHLY_SQL,
    "actuals_source_mix": ACTUALS_SOURCE_MIX_SQL,
    "top_delayed_routes_monthly": TOP_DELAYED_ROUTES_MONTHLY_SQL,
    "flight_id_collisions": FLIGHT_ID_COLLISIONS_SQL,
    "load_slv_airport": LOAD_SLV_AIRPORT_SQL,
    "load_slv_route": LOAD_SLV_ROUTE_SQL,
    "load_dim_airline": LOAD_DIM_AIRLINE_SQL,
    "load_dim_airport": LOAD_DIM_AIRPORT_SQL,
    "load_dim_event_type": LOAD_DIM_EVENT_TYPE_SQL,
    "load_dim_customer": LOAD_DIM_CUSTOMER_SQL,
    "load_dim_data_product": LOAD_DIM_DATA_PRODUCT_SQL,
    "load_dim_route": LOAD_DIM_ROUTE_SQL,
    "load_fact_route_performance": LOAD_FACT_ROUTE_PERFORMANCE_SQL,
    "overlapping_work_orders": OVERLAPPING_WORK_ORDERS_SQL,
    "load_slv_flight_events": LOAD_SLV_FLIGHT_EVENTS_SQL,
    "message_bus_traffic": MESSAGE_BUS_TRAFFIC_SQL,
    "load_dim_aircraft": LOAD_DIM_AIRCRAFT_SQL,
    "load_fact_flight_operations": LOAD_FACT_FLIGHT_OPERATIONS_SQL,
    "null_key_profile": NULL_KEY_PROFILE_SQL,
    "assert_not_null": ASSERT_NOT_NULL_SQL,
    "fact_flights_unknown_member": FACT_FLIGHTS_UNKNOWN_MEMBER_SQL,
    "aircraft_as_of_misses": AIRCRAFT_AS_OF_MISSES_SQL,
    "load_fact_flight_events": LOAD_FACT_FLIGHT_EVENTS_SQL,
    "load_fact_flight_history": LOAD_FACT_FLIGHT_HISTORY_SQL,
    "load_fact_product_subscriptions": LOAD_FACT_PRODUCT_SUBSCRIPTIONS_SQL,
    "event_volume_daily": EVENT_VOLUME_DAILY_SQL,
    "delay_notice_coverage": DELAY_NOTICE_COVERAGE_SQL,
    "resolve_tracker_flights": RESOLVE_TRACKER_FLIGHTS_SQL,
    "unresolved_tracker_rows": UNRESOLVED_TRACKER_ROWS_SQL,
    "load_slv_aircraft_maintenance": LOAD_SLV_AIRCRAFT_MAINTENANCE_SQL,
    "load_fact_aircraft_utilization": LOAD_FACT_AIRCRAFT_UTILIZATION_SQL,
    "hour_budget_violations": HOUR_BUDGET_VIOLATIONS_SQL,
    "fleet_utilization_monthly": FLEET_UTILIZATION_MONTHLY_SQL,
    "scd2_merge_latest_snapshot": SCD2_MERGE_LATEST_SNAPSHOT_SQL,
    "backfill_history_by_year": BACKFILL_HISTORY_BY_YEAR_SQL,
    "rerun_flight_load_idempotent": RERUN_FLIGHT_LOAD_IDEMPOTENT_SQL,
    "stream_fact_flight_events": STREAM_FACT_FLIGHT_EVENTS_SQL,
    "tail_day_rotation": TAIL_DAY_ROTATION_SQL,
    "hub_carrier_daily_share": HUB_CARRIER_DAILY_SHARE_SQL,
    "load_dim_date": LOAD_DIM_DATE_SQL,
    "load_slv_aircraft": LOAD_SLV_AIRCRAFT_SQL,
    "scd2_integrity_report": SCD2_INTEGRITY_REPORT_SQL,
    "dedup_tie_report": DEDUP_TIE_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "orphan_key_report": ORPHAN_KEY_REPORT_SQL,
    "silver_reject_summary": SILVER_REJECT_SUMMARY_SQL,
    "revision_batch_upsert": REVISION_BATCH_UPSERT_SQL,
    "relink_late_events": RELINK_LATE_EVENTS_SQL,
    "refresh_route_performance_dates": REFRESH_ROUTE_PERFORMANCE_DATES_SQL,
    "refresh_utilization_dates": REFRESH_UTILIZATION_DATES_SQL,
    "upsert_flights_schedule_key": UPSERT_FLIGHTS_SCHEDULE_KEY_SQL,
    "stream_flight_actuals": STREAM_FLIGHT_ACTUALS_SQL,
    "restate_late_days": RESTATE_LATE_DAYS_SQL,
    "retention_across_nightly_runs": RETENTION_ACROSS_NIGHTLY_RUNS_SQL,
    "load_facts_through_silver_keys": LOAD_FACTS_THROUGH_SILVER_KEYS_SQL,
    "rebuild_aircraft_versions": LOAD_DIM_AIRCRAFT_SQL,
    "archived_current_flights": ARCHIVED_CURRENT_FLIGHTS_SQL,
    "fact_flight_test_suite": FACT_FLIGHT_TEST_SUITE_SQL,
    "gated_flight_load_failure": GATED_FLIGHT_LOAD_FAILURE_SQL,
    "route_block_time_drift": ROUTE_BLOCK_TIME_DRIFT_SQL,
    "unmapped_flown_routes": UNMAPPED_FLOWN_ROUTES_SQL,
    "knock_on_delay_monthly": KNOCK_ON_DELAY_MONTHLY_SQL,
    "fleet_reliability_monthly": FLEET_RELIABILITY_MONTHLY_SQL,
    "day_type_performance": DAY_TYPE_PERFORMANCE_SQL,
    "route_delay_vs_archive": ROUTE_DELAY_VS_ARCHIVE_SQL,
    "subscription_movement_monthly": SUBSCRIPTION_MOVEMENT_MONTHLY_SQL,
    "schedule_change_history": SCHEDULE_CHANGE_HISTORY_SQL,
    "purge_aged_flights": PURGE_AGED_FLIGHTS_SQL,
}
