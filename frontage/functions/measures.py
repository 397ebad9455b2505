"""Column expressions for business and local market metrics."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual consumer spending per capita, in dollars, at the mean income.
SPENDING_RATES = {
    "total_spending_adjusted": 64835,
    "housing_adjusted": 12188,
    "healthcare_adjusted": 10373,
    "food_and_beverages_adjusted": 4708,
    "gas_and_energy_adjusted": 1320,
    "other_spending_adjusted": 36245,
}

# Business category -> spending columns summed for an existing business.
BUSINESS_SPENDING = {
    "restaurant": ["food_and_beverages_adjusted"],
    "retail": ["other_spending_adjusted", "total_spending_adjusted"],
    "services": ["healthcare_adjusted", "other_spending_adjusted"],
    "office": ["housing_adjusted"],
    "mixed use": ["other_spending_adjusted"],
}

# Site category -> tract spending column used to evaluate the site.
SITE_SPENDING = {
    "restaurant": "demographic_food_spending",
    "retail": "demographic_spending",
    "services": "demographic_healthcare_spending",
    "mixed use": "demographic_housing_spending",
    "office": "demographic_energy_spending",
}

# Input columns of :func:`spending_ratios`.
RATIO_INPUTS = ["spending_adjusted", "total_population", "foot_traffic_proxy"]


def weighted_rating() -> Column:
    """Shrink the rating toward 0 when the rating count is low. Return 0 if the rating or the count is null."""
    return F.expr(
        """
        CASE WHEN rating IS NULL OR user_ratings_total IS NULL THEN 0D
             ELSE try_divide(rating * user_ratings_total, user_ratings_total + 1D) END"""
    )


def aggregate_sentiment() -> Column:
    """Average the sentiment of the best and worst reviews, falling back to whichever is non-null, then to 0."""
    top = F.col("top_review_sentiment")
    low = F.col("low_review_sentiment")
    return F.coalesce((top + low) / 2, top, low, F.lit(0.0))


def kilometres(metres: str) -> Column:
    return F.col(metres) / 1000


def foot_traffic_proxy(station_km: Column) -> Column:
    """Estimate foot traffic by inverse distance decay: 1 at a station and 0.5 at one kilometre."""
    return F.try_divide(F.lit(1.0), station_km + 1)


def population_density() -> Column:
    """Compute the population per square mile."""
    return F.try_divide("total_population", "area_sq_miles")


def income_adjusted_spending(mean_income: Column) -> dict[str, Column]:
    """Estimate a tract's spending by type, assuming spending is proportional to income."""
    relative_income = F.try_divide("median_household_income", mean_income)
    population = F.col("total_population")
    return {
        name: relative_income * rate * population
        for name, rate in SPENDING_RATES.items()
    }


def _case_by_category(category_column: str, branches: dict[str, Column]) -> Column:
    category, case_expr = F.col(category_column), F
    for value, result in branches.items():
        case_expr = case_expr.when(category == value, result)
    return case_expr


def business_spending(category_column: str = "category_name") -> Column:
    """Sum the spending columns for a business's category, treating nulls as 0. Unmapped categories use the total."""
    sums = {
        name: reduce(add, map(F.zeroifnull, columns))
        for name, columns in BUSINESS_SPENDING.items()
    }
    return _case_by_category(category_column, sums).otherwise(
        F.col("total_spending_adjusted")
    )


def site_spending(category_column: str = "category_name") -> Column:
    """Return the tract spending for a site's category, or null if the category is unmapped."""
    return _case_by_category(
        category_column, {name: F.col(column) for name, column in SITE_SPENDING.items()}
    )


def spending_ratios() -> dict[str, Column]:
    """Derive per-capita and foot-traffic-weighted spending from ``spending_adjusted``."""
    return {
        "spending_per_capita": F.expr(
            "try_divide(spending_adjusted, total_population + 1)"
        ),
        "traffic_weighted_spending": F.expr("spending_adjusted * foot_traffic_proxy"),
    }


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
