"""Store every headline KPI and business report from one shared star build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.operators import analyses, kpis
from thali.operators.star import Star
from thali.sources.store import TableStore

# The sixteen stored reports, in the source system's order.
REPORTS = {
    "total_orders": lambda s: kpis.total_orders(s.fact),
    "total_revenue": lambda s: kpis.total_revenue(s.fact),
    "average_price": lambda s: kpis.average_price(s.fact),
    "average_rating": lambda s: kpis.average_rating(s.fact),
    "monthly_trend": analyses.monthly_trend,
    "quarterly_orders": analyses.quarterly_orders,
    "yearly_orders": analyses.yearly_orders,
    "day_of_week_orders": analyses.day_of_week_orders,
    "top_cities": analyses.top_cities,
    "state_revenue": analyses.state_revenue,
    "top_restaurants": analyses.top_restaurants,
    "category_orders": analyses.category_orders,
    "dish_orders": analyses.dish_orders,
    "cuisine_performance": analyses.cuisine_performance,
    "price_range_distribution": analyses.price_range_distribution,
    "rating_distribution": analyses.rating_distribution,
}


def store_reports(star: Star, store: TableStore) -> DataFrame:
    """Write each report as a table (replacing earlier versions); one row per report with its size."""
    counts = []
    for name, build in REPORTS.items():
        stored = store.write(build(star), name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
