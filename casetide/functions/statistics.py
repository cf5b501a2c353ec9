"""Error metrics, correlation and rates. All aggregates support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INCIDENCE_BASE = 100_000


def _squared_error(label_col: str, prediction_col: str) -> Column:
    error = F.col(label_col).cast("double") - F.col(prediction_col)
    return error * error


def has_multiple_values(value: Column | str) -> Column:
    """Check if a group's values differ. Avoids variance, which is prone to rounding error."""
    return F.min(value) < F.max(value)


def rmse(label_col: str, prediction_col: str) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(_squared_error(label_col, prediction_col)))


def r2(label_col: str, prediction_col: str) -> Column:
    """Compute R-squared as 1 - SSE/SST, which may be negative.

    Constant labels score 1 if predicted exactly and 0 otherwise. Fewer than two rows yield null.
    """
    mse = F.avg(_squared_error(label_col, prediction_col))
    score = F.when(
        has_multiple_values(label_col), 1 - F.try_divide(mse, F.var_pop(label_col))
    ).otherwise((mse == 0).cast("double"))
    return F.when(F.count(prediction_col) >= 2, score)


def pearson(col1: Column, col2: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either side is constant."""
    x = F.when(col2.isNotNull(), col1)
    y = F.when(col1.isNotNull(), col2)
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def incidence(cases: Column, population: Column) -> Column:
    """Compute cases per 100,000 inhabitants, or null if the population is not positive."""
    return F.when(population > 0, cases.cast("double") * INCIDENCE_BASE / population)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for fractions of positive 64-bit integers, where doubles could tie.

    The key holds the integer part and two fractional digits in base 2**63. Unequal fractions
    differ by more than 2**-126, so their keys always differ.
    """
    base = F.lit(str(2**63)).cast("decimal(19, 0)")
    digits, dividend = [], numerator
    for i in range(3):
        digits.append(F.call_function("div", dividend, denominator).alias(f"digit_{i}"))
        dividend = (dividend % denominator).cast("decimal(19, 0)") * base
    return F.struct(*digits)
