"""Money arithmetic. Sums are exact decimals and are cast to double only for division.

Means and percentages therefore don't depend on row order. They are computed from whole cents, so
equal ratios produce identical doubles. Division by zero always returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"

# Statistics within this tolerance of zero are treated as rounding error.
EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to whole cents, as a double."""
    return F.rint(as_column(amount).cast("double") * 100)


def mean_from_total(total: Column | str, count: Column | str) -> Column:
    """Compute the mean amount from a total and a count."""
    return F.try_divide(to_cents(total), as_column(count) * 100)


def mean_money(amount: Column | str) -> Column:
    """Aggregate: return the unrounded mean. Spark's decimal ``avg`` keeps only six places."""
    return mean_from_total(F.sum(amount), F.count(amount))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, for amounts or counts."""
    # A negative total can produce -0.0; adding zero normalizes it to 0.0.
    return F.try_divide(to_cents(part) * 100, to_cents(total)) + 0.0


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate: sum the rows matching ``condition``, returning zero if there are no values."""
    return coalesce_zero(
        F.sum(value if condition is None else F.when(condition, as_column(value)))
    )


def weighted_total(amount: Column | str, weight: Column | str) -> Column:
    """Aggregate: return the exact sum of amounts weighted by the row count in ``weight``."""
    return F.sum(as_column(amount) * as_column(weight)).cast(TOTAL_TYPE)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly zero."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: check for multiple distinct values. A constant's variance may not be exactly 0."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs; null if x or y is constant."""
    both_non_null = x.isNotNull() & y.isNotNull()
    x = F.when(both_non_null, x.cast("double"))
    y = F.when(both_non_null, y.cast("double"))
    coefficient = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(has_multiple_values(x) & has_multiple_values(y), coefficient)
