"""Aggregate expressions that measure forecast error and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices, errors and standard deviations below this are treated as zero.
EPSILON = 1e-9


def mse(error: Column) -> Column:
    """Compute the mean squared error."""
    return F.avg(error * error)


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(mse(error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(error))


def is_zero(actual: Column) -> Column:
    """Return true if ``actual`` is within ``EPSILON`` of zero, making relative error undefined."""
    return F.abs(actual) < EPSILON


def mape(error: Column, actual: Column) -> Column:
    """Compute the mean absolute percentage error over rows with a non-zero actual value."""
    return F.avg(F.when(~is_zero(actual), 100 * F.abs(F.try_divide(error, actual))))


def correlation_from_sums(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Compute Pearson correlation from centred sums; null if ``n < 2`` or either variance is 0."""
    has_variance = F.least(sxx, syy) >= n * EPSILON**2
    coefficient = F.try_divide(sxy, F.greatest(F.sqrt(sxx * syy), F.abs(sxy)))
    return F.when((n >= 2) & has_variance, coefficient)


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson correlation over non-null pairs. Unlike ``corr``, this never raises."""
    return correlation_from_sums(
        F.regr_count(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    )
