"""Column expressions that render values as text for records and messages.

Times are rendered from epoch microseconds, so the output does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def iso_instant(ts: Column | str) -> Column:
    """UTC ISO-8601 text yyyy-MM-ddTHH:mm:ssZ; 3 or 6 fraction digits only when non-zero."""
    us = F.unix_micros(_col(ts))
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))
    days = ((us - tod) / F.lit(MICROS_PER_DAY)).cast("int")
    frac = F.pmod(tod, F.lit(1_000_000))
    secs = ((tod - frac) / F.lit(1_000_000)).cast("long")
    hh = (secs / 3600).cast("long")
    mm = F.pmod((secs / 60).cast("long"), F.lit(60))
    ss = F.pmod(secs, F.lit(60))
    fraction = (F.when(frac == 0, F.lit(""))
                .when(F.pmod(frac, F.lit(1000)) == 0,
                      F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
                .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    text = F.concat(F.date_from_unix_date(days).cast("string"), F.lit("T"),
                    _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss), fraction, F.lit("Z"))
    return F.when(us.isNotNull(), text)


def hour_floor(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def format_location(geo: Column | str) -> Column:
    """'lat,lon' with each number as its shortest round-trip decimal, or null."""
    g = _col(geo)
    lat, lon = g.getField("latitude"), g.getField("longitude")
    return F.when(g.isNotNull() & lat.isNotNull() & lon.isNotNull(),
                  F.concat(lat.cast("string"), F.lit(","), lon.cast("string")))


# A transport time is valid when it is exactly this shape and names a real
# calendar date and time of day (checked by parsing the first 19 characters).
WIRE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def parse_wire_time(text: Column | str) -> Column:
    """Parse an ISO-8601 UTC instant; null when it is not exactly valid.

    Fraction digits beyond microseconds are dropped.
    """
    s = _col(text)
    base = F.try_to_timestamp(F.concat(F.substring(s, 1, 19), F.lit("Z")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    frac_digits = F.regexp_extract(s, r"\.(\d{1,9})Z\z", 1)
    micros = F.when(frac_digits == "", F.lit(0)).otherwise(
        F.rpad(F.substring(frac_digits, 1, 6), 6, "0").cast("long"))
    parsed = F.timestamp_micros(F.unix_micros(base) + micros)
    return F.when(s.rlike(WIRE_TIME_SHAPE) & base.isNotNull(), parsed)
