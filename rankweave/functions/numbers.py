"""Strict parsing and lossless formatting of numeric strings.

Arguments are SQL expressions. A plain cast is too lenient for input files: it accepts ``4f``,
``NaN``, hexadecimal floats and control characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII numbers with an optional sign; decimals may include a decimal point and an exponent.
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

# Value format for dense matrix files: scientific notation with 18 decimal places.
MATRIX_VALUE_FORMAT = "%.18e"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces, tabs and carriage returns."""
    return f"btrim({expr}, concat(' ', char(9), char(13)))"


def _cast_if_matching(expr: str, pattern: str, sql_type: str) -> str:
    trimmed = trim_sql(expr)
    return rf"CASE WHEN {trimmed} RLIKE r'\A{pattern}\z' THEN try_cast({trimmed} AS {sql_type}) END"


def parse_id(expr: str) -> Column:
    """Trim a field and parse it as a 64-bit integer, returning null if it is invalid."""
    return F.expr(_cast_if_matching(expr, INTEGER_PATTERN, "bigint"))


def parse_decimal(expr: str) -> Column:
    """Trim a field and parse it as a double, returning null if invalid or infinity on overflow."""
    return F.expr(_cast_if_matching(expr, DECIMAL_PATTERN, "double"))


def parse_decimals(expr: str) -> Column:
    """Parse each element of a string array with the same rules as :func:`parse_decimal`."""
    return F.expr(
        f"transform({expr}, x -> {_cast_if_matching('x', DECIMAL_PATTERN, 'double')})"
    )


def format_values(expr: str) -> Column:
    """Format an array of doubles as a comma-separated string that round-trips exactly."""
    formatted = f"transform({expr}, x -> format_string('{MATRIX_VALUE_FORMAT}', x))"
    return F.expr(f"array_join({formatted}, ',')")
