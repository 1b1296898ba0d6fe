"""Collection stamps (``yyyyMMdd_HHmmss`` in UTC) and UTC calendar fields.

Every expression here is independent of ``spark.sql.session.timeZone``: the
stamp is parsed with an explicit UTC zone and hours and dates are derived from
epoch arithmetic instead of the session-zone ``hour()`` / ``to_date()``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP_SHAPE = r"^[0-9]{8}_[0-9]{6}$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(c) -> Column:
    """Stamp text -> UTC timestamp; null unless exactly 15 characters of the
    form ``yyyyMMdd_HHmmss`` naming a real calendar date and time.

    The text is parsed with an explicit ``+0000`` offset, so the session time
    zone plays no part; the shape check keeps the parse strict.
    """
    s = _col(c)
    return F.when(
        s.rlike(_STAMP_SHAPE),
        F.try_to_timestamp(F.concat(s, F.lit("+0000")), F.lit("yyyyMMdd_HHmmssZ")),
    )


def utc_hour(c) -> Column:
    """UTC hour of day, 0 to 23, of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(_col(c)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def _stamp_of_seconds(secs: Column) -> Column:
    day_secs = F.pmod(secs, F.lit(86_400))
    return F.concat(
        F.date_format(F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int")), "yyyyMMdd"),
        F.lit("_"),
        F.format_string(
            "%02d%02d%02d",
            (day_secs / 3600).cast("int"),
            ((day_secs % 3600) / 60).cast("int"),
            (day_secs % 60).cast("int"),
        ),
    )


def format_stamp(c) -> Column:
    """Timestamp -> ``yyyyMMdd_HHmmss`` in UTC, fractional seconds dropped.

    Calendar parts come from epoch arithmetic, so the session time zone
    plays no part.
    """
    return _stamp_of_seconds(F.floor(F.unix_micros(_col(c)) / F.lit(1_000_000)))
