"""Numeric parsing of diagnosis codes for range matching."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace


def parse_numeric_code(code: Column) -> Column:
    """Parse the code's ASCII digits as a long, without padding; null if no digits or on overflow."""
    return regexp_replace(code, "[^0-9]", "").try_cast("long")
