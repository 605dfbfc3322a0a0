"""Helpers for missing values, clipping, bucketing and safe division."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CATEGORY = "nan"

# The characters with Unicode's White_Space property, and the four ASCII information separators.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_present(number: float | None) -> bool:
    """Return whether a scalar, such as a model parameter, is finite and not None."""
    return number is not None and math.isfinite(number)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(finite_or_null_sql(col_name))


def finite_or_null_sql(col_name: str) -> str:
    """Return ``finite_or_null`` as SQL. Expressions over all features are much faster to plan when built as strings."""
    return f"if(abs(double(`{col_name}`)) < double('inf'), `{col_name}`, NULL)"


def number_sql(number: float | None) -> str:
    """Format a scalar as a SQL double at full precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def fill_missing_category(col_name: str) -> Column:
    """Replace nulls with ``MISSING_CATEGORY``, which the models treat as a separate category."""
    return F.expr(f"coalesce(`{col_name}`, '{MISSING_CATEGORY}')")


def clip(number: Column | str, low: float, high: float) -> Column:
    """Clip the number to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    number = as_column(number)
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def bucketize(
    number: Column | str, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bucket [edge, next edge) containing the number, or null if it is out of range."""
    number = as_column(number)
    bucket = F.when(number < edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        bucket = bucket.when(number < upper, label)
    return bucket


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total, or null if total is 0. Dividing last gives equal fractions identical results."""
    return F.try_divide(as_column(part) * 100.0, total)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def stable_mean(number: Column) -> Column:
    """Return a numerically stable mean aggregate. Integer parts sum exactly, limiting rounding error in long sums."""
    return F.avg(F.rint(number)) + F.avg(number - F.rint(number))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer and round up, using only integer arithmetic."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))
