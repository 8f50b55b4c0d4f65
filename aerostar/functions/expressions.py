"""Column expressions used by the loads: standardisation, parsing, identifiers, durations and calendar parts.

Every function returns a built-in Spark ``Column`` so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Timestamp and date layouts found in the feeds.
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"
SPACE_MINUTES = "yyyy-MM-dd HH:mm"
SPACE_SECONDS = "yyyy-MM-dd HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"

# How a value in one of these layouts normally looks. Such text also casts to the same value, in less time.
# Year 0 is left to the layouts.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PLAIN_SHAPES = {
    ISO_UTC: f"{_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z",
    SPACE_MINUTES: f"{_DATE} [0-9]{{2}}:[0-9]{{2}}",
    SPACE_SECONDS: f"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
    ISO_DATE: _DATE,
}

# Sentinels used where a NULL must compare equal to a NULL.
OPEN_END_DATE = "9999-12-31"
NULL_KEY = -1
NULL_TIME = "1900-01-01 00:00:00"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: ColumnOrName) -> Column:
    """Trimmed, upper case, empty as NULL."""
    return F.nullif(F.upper(F.trim(_c(c))), F.lit(""))


def preferred_code(*cols: ColumnOrName) -> Column:
    """The first present code among ``cols`` (IATA before ICAO); blank counts as absent."""
    return F.coalesce(*[norm_code(c) for c in cols])


def map_domain(c: ColumnOrName, mapping: dict[str, object], default=None) -> Column:
    """Map normalised codes to domain values; unmapped values give ``default`` (NULL by default)."""
    key = norm_code(c)
    expr = None
    for raw, value in mapping.items():
        cond = key == F.lit(raw)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def normalize_identifier(c: ColumnOrName) -> Column:
    """Tail numbers: upper case, trimmed, dashes removed; empty as NULL."""
    return F.nullif(F.upper(F.regexp_replace(F.trim(_c(c)), "-", "")), F.lit(""))


def strip_leading_zeros(c: ColumnOrName) -> Column:
    """Flight numbers: trimmed with leading zeros removed; a number made only of zeros becomes ``0``."""
    return F.regexp_replace(F.trim(_c(c)), r"^0+(?=.)", "")


def _cast_if_plain(s: Column, formats: Sequence[str], to: str) -> list[Column]:
    """The cast of text that plainly has one of the layouts, if any of them has a plain shape; NULL for other text."""
    shapes = [PLAIN_SHAPES[f] for f in formats if f in PLAIN_SHAPES]
    return [F.when(s.rlike(f"^(?:{'|'.join(shapes)})\\z"), s.try_cast(to))] if shapes else []


def parse_timestamp(c: ColumnOrName, *formats: str) -> Column:
    """Text to ``timestamp_ntz`` by the first layout that fits; other text gives NULL."""
    s = F.trim(_c(c))
    return F.coalesce(*_cast_if_plain(s, formats, "timestamp_ntz"),
                      *[F.try_to_timestamp(s, F.lit(f)).cast("timestamp_ntz") for f in formats])


def parse_date(c: ColumnOrName, *formats: str) -> Column:
    """Text to date by the first layout that fits; other text gives NULL."""
    s = F.trim(_c(c))
    return F.coalesce(*_cast_if_plain(s, formats, "date"), *[F.try_to_date(s, f) for f in formats])


def parse_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Trimmed text to ``decimal(p,s)``; unparsable or overflowing text gives NULL."""
    return F.trim(_c(c)).try_cast(f"decimal({precision},{scale})")


def parse_int(c: ColumnOrName) -> Column:
    """Whole-number text to int; anything else (empty, fractional, junk, overflow) gives NULL."""
    s = F.trim(_c(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def unparsable(raw: ColumnOrName, parsed: ColumnOrName) -> Column:
    """TRUE when a present raw value did not parse."""
    return _c(raw).isNotNull() & _c(parsed).isNull()


def composite_id(*cols: ColumnOrName, sep: str = "-") -> Column:
    """Identifiers such as ``route_id`` = origin-destination; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(c))
    return F.concat(*parts)


def hash_id(*cols: ColumnOrName, sep: str = "|", null_marker: str = "~") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``, a NULL part written as ``null_marker``."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit(null_marker)) for c in cols]))


def flight_hash(carrier: ColumnOrName, number: ColumnOrName, flight_date: ColumnOrName) -> Column:
    """``flight_id``: hash of carrier, flight number and the date as yyyy-MM-dd."""
    return hash_id(carrier, number, F.date_format(_c(flight_date), ISO_DATE))


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero, negative when ``end`` is earlier."""
    micros = F.unix_micros(_c(end).cast("timestamp")) - F.unix_micros(_c(start).cast("timestamp"))
    return F.when(micros >= 0, F.floor(micros / F.lit(60_000_000))).otherwise(
        -F.floor(-micros / F.lit(60_000_000))).cast("int")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_seconds(_c(end).cast("timestamp")) - F.unix_seconds(_c(start).cast("timestamp"))


def half_up_div(num: ColumnOrName, den: ColumnOrName, scale: int = 2, precision: int = 10) -> Column:
    """Exact ``num / den`` rounded half up (away from zero) to ``scale`` places, as ``decimal(precision, scale)``.

    ``num`` must be integral, or a decimal whose scale is at most ``scale``. The rounding is done by integer
    division, so no intermediate rounding can move a result across a half. NULL when ``den`` is 0 or NULL.
    """
    n = (_c(num).cast("decimal(36,10)") * F.lit(10 ** scale)).cast("decimal(30,0)")
    d2 = (_c(den).cast("decimal(30,0)") * 2).cast("decimal(30,0)")
    q = (F.abs(n) * 2 + d2 / 2).cast("decimal(31,0)")
    quotient = ((q - F.pmod(q, d2)) / d2).cast("decimal(31,0)")
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    scaled = signed * F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    return F.when(d2.isNull() | (d2 == 0), F.lit(None)).otherwise(scaled).cast(f"decimal({precision},{scale})")


def hours_between(start: ColumnOrName, end: ColumnOrName, precision: int = 10) -> Column:
    """Hours from ``start`` to ``end`` rounded half up to 2 places (block hours, downtime).

    The same as :func:`half_up_div`, in whole numbers: every leg needs it, and wide decimals are slow."""
    seconds = elapsed_seconds(start, end)
    hundredths = F.call_function("div", F.abs(seconds) * 200 + 3600, F.lit(7200)) * F.signum(seconds).cast("bigint")
    return (hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def mean_half_up(c: ColumnOrName, scale: int = 2, precision: int = 10) -> Column:
    """Aggregate: exact mean of the non-NULL values, whole numbers or decimals, rounded half up; NULL over no values."""
    return half_up_div(F.sum(_c(c)), F.count(_c(c)), scale, precision)


def percent_half_up(part: ColumnOrName, whole: ColumnOrName, precision: int = 5) -> Column:
    """``part / whole * 100`` rounded half up to 2 places."""
    return half_up_div(_c(part).cast("decimal(38,0)") * 100, whole, 2, precision)


def date_key(c: ColumnOrName) -> Column:
    """Date part of a date or timestamp as the integer yyyymmdd."""
    d = F.to_date(_c(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: ColumnOrName) -> Column:
    return F.to_date(_c(c).cast("string"), "yyyyMMdd")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.to_date(_c(c)), "month")


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Day, ISO week, month, quarter and year as smallints."""
    d = F.to_date(_c(c))
    return {
        "day": F.dayofmonth(d).cast("smallint"),
        "week": F.weekofyear(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "year": F.year(d).cast("smallint"),
    }


def fiscal_period(c: ColumnOrName, start_month: int = 4) -> dict[str, Column]:
    """Fiscal year (named for the calendar year it starts in) and quarter, for a year starting in ``start_month``."""
    shifted = F.add_months(F.to_date(_c(c)), 1 - start_month)
    return {"fiscal_year": F.year(shifted).cast("smallint"), "fiscal_quarter": F.quarter(shifted).cast("smallint")}


def is_weekend(c: ColumnOrName) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(F.to_date(_c(c))) >= 5


def business_day_flags(c: ColumnOrName, is_holiday: ColumnOrName) -> dict[str, Column]:
    weekend = is_weekend(c)
    holiday = F.coalesce(_c(is_holiday), F.lit(False))
    return {"is_weekend_flag": weekend, "business_day_flag": ~weekend & ~holiday, "holiday_flag": holiday}


def is_json_object(c: ColumnOrName) -> Column:
    """TRUE when the text is a well-formed JSON object (any other JSON value or broken text gives FALSE)."""
    return F.json_object_keys(_c(c)).isNotNull()


def parse_payload(c: ColumnOrName, schema) -> Column:
    """Semi-structured payload text to a typed struct."""
    return F.from_json(_c(c), schema)


def text_flag(c: ColumnOrName, true_values=("Y", "TRUE"), false_values=None) -> Column:
    """Text flags to booleans, compared trimmed and in any case.

    Without ``false_values``, values in ``true_values`` give TRUE and everything else (NULL included) FALSE. With
    ``false_values``, those give FALSE and anything else NULL.
    """
    key = norm_code(c)
    if false_values is None:
        return F.coalesce(key.isin(*true_values), F.lit(False))
    return F.when(key.isin(*true_values), F.lit(True)).when(key.isin(*false_values), F.lit(False))


def reject_reason(*checks: tuple[Column, str]) -> Column:
    """``;``-joined reasons of the failed checks, NULL when all pass."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for cond, label in checks]
    return F.nullif(F.concat_ws(";", *parts), F.lit(""))
