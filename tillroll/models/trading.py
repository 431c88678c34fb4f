"""Infer the chain's trading periods from sales dates, which include outliers that are years off."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import DATE_COLUMN

# A day is busy if it has at least a tenth of the sales of a typical day.
_TRADING_THRESHOLD_DIVISOR = 10
# Maximum gap in days between busy days of one period, and minimum number of busy days per period.
_LONGEST_BREAK, _FEWEST_BUSY_DAYS = 31, 7


def infer_trading_days(daily_counts: DataFrame) -> list[date]:
    """Return all dates in the trading periods, with or without sales, from a daily sales ``count``.

    A typical day's volume is the sales-weighted median of the daily counts. The period with the most
    sales is included regardless of length. Two-digit years bound the number of dates collected.
    """
    sales_by_day = dict(
        daily_counts.dropna(subset=DATE_COLUMN)
        .groupBy(DATE_COLUMN)
        .agg(F.sum("count"))
        .collect()
    )
    sorted_counts = sorted(sales_by_day.values())
    total = sum(sales_by_day.values())
    weighted_median = next(
        (
            n
            for n, cumsum in zip(sorted_counts, accumulate(sorted_counts))
            if 2 * cumsum >= total
        ),
        0,
    )

    periods: list[list[date]] = []
    for day in sorted(
        day
        for day, count in sales_by_day.items()
        if count * _TRADING_THRESHOLD_DIVISOR >= weighted_median
    ):
        if not periods or (day - periods[-1][-1]).days > _LONGEST_BREAK:
            periods.append([])
        periods[-1].append(day)
    volumes = [sum(sales_by_day[day] for day in period) for period in periods]
    return [
        period[0] + timedelta(days=offset)
        for period, volume in zip(periods, volumes)
        if len(period) >= _FEWEST_BUSY_DAYS or volume == max(volumes)
        for offset in range((period[-1] - period[0]).days + 1)
    ]
