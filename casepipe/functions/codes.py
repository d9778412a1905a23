"""Official territory codes: two digits for a department, five for a municipality."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, trim, when

DEPARTMENT_DIGITS = 2
MUNICIPALITY_DIGITS = 5


def _restore_leading_zero(code: Column | str, digits: int) -> Column:
    """Zero-pad numeric codes that are one digit short, e.g. after a spreadsheet export. Only trim other codes."""
    trimmed = trim(code)
    needs_padding = (octet_length(trimmed) == digits - 1) & ~trimmed.rlike("[^0-9]")
    return when(needs_padding, concat(lit("0"), trimmed)).otherwise(trimmed)


def department_code(code: Column | str = "departamento") -> Column:
    """Return the department code with its leading zero restored."""
    return _restore_leading_zero(code, DEPARTMENT_DIGITS)


def municipality_code(code: Column | str = "ciudad_municipio") -> Column:
    """Return the municipality code with its leading zero restored."""
    return _restore_leading_zero(code, MUNICIPALITY_DIGITS)


def department_column() -> Column:
    """Return the normalized department code aliased as `departamento`, for use in `select` or `groupBy`."""
    return department_code().alias("departamento")


def municipality_column() -> Column:
    """Return the normalized municipality code aliased as `ciudad_municipio`, for use in `select` or `groupBy`."""
    return municipality_code().alias("ciudad_municipio")
