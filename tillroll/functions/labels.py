"""Fixed business rules for classifying prices, regions, payments and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each price tier to its exclusive upper bound on list price.
PRICE_TIERS = {"Budget": 100, "Mid-Range": 300, "Premium": 500}
TOP_PRICE_TIER = "Luxury"

# Maps each region category to its regions.
REGION_CATEGORIES = {
    "Central": ["Midwest"],
    "Eastern": ["Northeast", "Southeast"],
    "Western": ["Southwest", "West"],
}
OTHER_REGION_CATEGORY = "Other"

# Payment methods that have a dedicated flag.
BANK_TRANSFER = "Bank Transfer"
CASH = "Cash"


def price_tier(list_price: Column) -> Column:
    """Return the tier for a list price. A null price falls through to the top tier."""
    cases = [F.when(list_price < limit, tier) for tier, limit in PRICE_TIERS.items()]
    return F.coalesce(*cases, F.lit(TOP_PRICE_TIER))


def region_category(region: Column) -> Column:
    """Return the category for a region, matching its name exactly."""
    cases = [
        F.when(region.isin(regions), name)
        for name, regions in REGION_CATEGORIES.items()
    ]
    return F.coalesce(*cases, F.lit(OTHER_REGION_CATEGORY))


def transaction_month() -> Column:
    """Truncate ``transaction_date`` to the first day of its month."""
    return F.trunc("transaction_date", "month").alias("transaction_month")
