"""Coercion of stored average text to numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  'NaN', 'Infinity', 'n/a' and empty text do not match.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text_to_double(c) -> Column:
    """Stored text -> double; empty, 'NaN', non-numeric and null text give null."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))
