"""Scalar arithmetic that treats null, NaN and infinity as missing values."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, exp, expr, lit, log, when

from fitwright.functions.columns import quoted

# Optional minus sign, digits and an optional fractional part. Does not match exponents, 'NaN' or separators.
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


def is_finite(value: Column) -> Column:
    """Check that a value is finite. False for infinities and NaN, which Spark orders above infinity; null for null."""
    return F.abs(value) < math.inf


def all_finite(column_names: Sequence[str]) -> Column:
    """Check that all the given columns contain finite numbers."""
    return expr(
        " AND ".join(
            f"abs({quoted(name)}) < double('infinity')" for name in column_names
        )
    )


def finite(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double. Returns null for any other string."""
    return when(text.rlike(rf"\A{PLAIN_DECIMAL}\z"), text.try_cast("double"))


def log_offset(value: Column, offset: float = 0.001) -> Column:
    """Compute ``ln(value + offset)``, which is defined at zero. Returns null if the sum is not positive."""
    return log(value + offset)


def clip(value: Column, low: float = -5.0, high: float = 5.0) -> Column:
    """Clamp to ``[low, high]``. Null and NaN map to null, whereas ``least`` and ``greatest`` would return a bound."""
    return (
        when(value < low, low).when(value <= high, value).when(value <= math.inf, high)
    )


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def huber(error: Column, delta: float = 1.0) -> Column:
    """Compute the Huber loss, which is quadratic up to ``delta`` and linear beyond it."""
    abs_error = F.abs(error)
    return when(abs_error <= delta, error * error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )


def usable_weight(weight: Column) -> Column:
    """Replace null, non-finite and negative sample weights with 0."""
    return when(is_finite(weight) & (weight > 0), weight).otherwise(0.0)


def unmetered_watt_hours(
    kilowatts: Column, metered_watt_hours: Sequence[Column]
) -> Column:
    """Return the watt-hours consumed in one minute at ``kilowatts``, minus the sum of the sub-meter readings."""
    return kilowatts * 1000 / 60 - reduce(operator.add, metered_watt_hours)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer-divide non-negative values, avoiding the floating-point rounding errors of ``floor(a / b)``."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))
