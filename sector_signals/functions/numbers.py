"""Numeric expressions that handle edge cases differently from the Spark built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, signum, when

_DECIMAL_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)


def round2(value: Column) -> Column:
    """Round a double's exact binary value to two decimal places, half to even, never returning negative zero.

    ``bround`` rounds the shortest decimal representation instead, so 0.025, which is slightly above the
    midpoint, becomes 0.02. Scaling by 100 can also produce a false tie. Since 100 = 64 + 32 + 4, the
    scaling error is a sum of exact products, and its sign determines the rounding direction.
    """
    scaled = value * 100.0
    scaling_error = (value * 64.0 - scaled) + value * 32.0 + value * 4.0
    correction = when(
        F.abs(scaled % 1.0) == 0.5, signum(scaling_error) / 4.0
    ).otherwise(0.0)
    return rint(scaled + correction) / 100.0 + 0.0


def parse_finite_double(text: Column) -> Column:
    """Parse a finite double, or return null. A plain cast would also accept ``NaN``, ``Infinity`` and ``10d``."""
    number = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_NUMBER_PATTERN) & (F.abs(number) < float("inf")),
        number + 0.0,
    )


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))
