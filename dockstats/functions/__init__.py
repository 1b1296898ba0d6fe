"""Column expressions shared by the operators (all JVM-side built-ins)."""

from dockstats.functions.coerce import decimal_text_to_double
from dockstats.functions.stamps import format_stamp, parse_stamp, utc_date, utc_hour

__all__ = ["decimal_text_to_double", "format_stamp", "parse_stamp", "utc_date", "utc_hour"]
