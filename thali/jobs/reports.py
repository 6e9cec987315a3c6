"""KPIs and business reports over the star built from the staged order rows.

Each job builds (or reuses) the star for ``data_dir`` and returns a lazy
report. The ``*_SQL`` constants restate each report in DuckDB SQL over the
same tables, for tests.
"""

from pyspark.sql import DataFrame, SparkSession

from thali.jobs.oracle_sql import STAR_ROWS_CTE
from thali.operators import analyses, kpis, retention, rollup
from thali.plans.warehouse import star_for


def _fact(spark, data_dir):
    return star_for(spark, data_dir).fact


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPI: number of orders (fact rows)."""
    return kpis.total_orders(_fact(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPI: revenue in INR millions as display text."""
    return kpis.total_revenue(_fact(spark, data_dir))


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPI: mean dish price as display text."""
    return kpis.average_price(_fact(spark, data_dir))


def average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPI: mean rating over rated orders."""
    return kpis.average_rating(_fact(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four headline KPIs in one row, one pass over the fact."""
    return kpis.kpi_summary(_fact(spark, data_dir))


def _star_job(fn, doc):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(star_for(spark, data_dir))
    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = doc
    return job


monthly_trend = _star_job(analyses.monthly_trend, "Orders and revenue per calendar month.")
quarterly_orders = _star_job(analyses.quarterly_orders, "Orders per quarter, by count ascending.")
yearly_orders = _star_job(analyses.yearly_orders, "Orders per calendar year.")
yearly_growth = _star_job(analyses.yearly_growth, "Orders per year with growth over the previous year.")
day_of_week_orders = _star_job(analyses.day_of_week_orders, "Orders per weekday, Sunday first.")
daily_orders = _star_job(analyses.daily_orders, "Orders and revenue per order date.")
weekend_vs_weekday = _star_job(analyses.weekend_vs_weekday, "Orders per active day, weekend vs weekday.")
top_cities = _star_job(analyses.top_cities, "The ten cities with most orders.")
state_revenue = _star_job(analyses.state_revenue, "Revenue per state, largest first.")
state_revenue_share = _star_job(analyses.state_revenue_share, "Each state's share of revenue.")
city_order_share = _star_job(analyses.city_order_share, "Each city's share of orders.")
top_restaurants = _star_job(analyses.top_restaurants, "The ten restaurant names with most orders.")
category_orders = _star_job(analyses.category_orders, "Orders per category.")
dish_orders = _star_job(analyses.dish_orders, "Orders per dish name.")
cuisine_performance = _star_job(analyses.cuisine_performance, "Orders and mean rating per category.")
price_range_distribution = _star_job(analyses.price_range_distribution,
                                     "Orders per price band with the source system's bounds.")
price_range_share = _star_job(analyses.price_range_share, "Share of orders per price band.")
rating_distribution = _star_job(analyses.rating_distribution, "Orders per exact rating value.")
rating_vs_demand = _star_job(analyses.rating_vs_demand, "Mean orders per dish by whole-star rating.")
city_monthly_trend = _star_job(analyses.city_monthly_trend, "Orders and revenue per city and month.")
top_dishes_per_category = _star_job(analyses.top_dishes_per_category, "Top three dishes per category.")
restaurant_scorecard = _star_job(analyses.restaurant_scorecard, "Per-restaurant orders, revenue and reach.")
shared_city_names = _star_job(analyses.shared_city_names, "City names used in two or more states.")

sales_rollup = _star_job(rollup.sales_rollup, "Orders and revenue at every level of place and time.")
restaurant_retention = _star_job(retention.restaurant_retention, "Branches that still get orders, by months since their first.")


def price_range_distribution_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per gap-free half-open price band; NULL prices in their own group."""
    return analyses.price_range_distribution(star_for(spark, data_dir), contiguous=True)


# ---------------------------------------------------------------- reference SQL

TOTAL_ORDERS_SQL = STAR_ROWS_CTE + "SELECT CAST(count(*) AS BIGINT) AS total_orders FROM fact"

TOTAL_REVENUE_SQL = STAR_ROWS_CTE + """
SELECT format('{:,.2f}', round(sum(price_inr) / 1000000, 2)) || ' INR Million' AS total_revenue FROM fact"""

AVERAGE_PRICE_SQL = STAR_ROWS_CTE + """
SELECT CAST(round(CAST(avg(price_inr) AS DECIMAL(14,6)), 2) AS VARCHAR) || ' INR' AS average_price
FROM fact"""

AVERAGE_RATING_SQL = STAR_ROWS_CTE + """
SELECT CAST(round(CAST(avg(fact_rating) AS DECIMAL(14,6)), 2) AS DECIMAL(5,2)) AS average_rating FROM fact"""

KPI_SUMMARY_SQL = STAR_ROWS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       format('{:,.2f}', round(sum(price_inr) / 1000000, 2)) || ' INR Million' AS total_revenue,
       CAST(round(CAST(avg(price_inr) AS DECIMAL(14,6)), 2) AS VARCHAR) || ' INR' AS average_price,
       CAST(round(CAST(avg(fact_rating) AS DECIMAL(14,6)), 2) AS DECIMAL(5,2)) AS average_rating
FROM fact"""

MONTHLY_TREND_SQL = STAR_ROWS_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       monthname(order_date) AS month_name, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY ALL ORDER BY 1, 2"""

QUARTERLY_ORDERS_SQL = STAR_ROWS_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(count(*) AS BIGINT) AS total_orders
FROM fact GROUP BY ALL ORDER BY total_orders, year, quarter"""

YEARLY_ORDERS_SQL = STAR_ROWS_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS total_orders
FROM fact GROUP BY ALL"""

YEARLY_GROWTH_SQL = STAR_ROWS_CTE + """,
y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS total_orders
      FROM fact GROUP BY ALL)
SELECT y.year, y.total_orders,
       CAST(round(CAST((y.total_orders - p.total_orders) * 100.0 AS DECIMAL(30,10))
                  / p.total_orders, 2) AS DECIMAL(10,2)) AS growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1 ORDER BY y.year"""

DAY_OF_WEEK_ORDERS_SQL = STAR_ROWS_CTE + """
SELECT dayname(order_date) AS day_name, CAST(count(*) AS BIGINT) AS total_orders
FROM fact GROUP BY dayname(order_date), dayofweek(order_date) ORDER BY dayofweek(order_date)"""

DAILY_ORDERS_SQL = STAR_ROWS_CTE + """
SELECT order_date, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM fact GROUP BY ALL ORDER BY 1"""

WEEKEND_VS_WEEKDAY_SQL = STAR_ROWS_CTE + """
SELECT CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(count(DISTINCT order_date) AS BIGINT) AS days,
       CAST(round(CAST(count(*) AS DECIMAL(30,10)) / count(DISTINCT order_date), 2) AS DECIMAL(20,2))
         AS orders_per_day
FROM fact GROUP BY 1"""

_CITY_ORDERS = STAR_ROWS_CTE + """,
cities AS (SELECT min(d_city) AS city, CAST(count(*) AS BIGINT) AS total_orders
           FROM rows GROUP BY lower(strip_accents(d_city)))
"""

TOP_CITIES_SQL = _CITY_ORDERS + "SELECT * FROM cities ORDER BY total_orders DESC, city LIMIT 10"

CITY_ORDER_SHARE_SQL = _CITY_ORDERS + """
SELECT city, total_orders,
  CAST(round(CAST(total_orders * 100 AS DECIMAL(30,10)) / sum(total_orders) OVER (), 2) AS DECIMAL(10,2))
    AS share_pct,
  CAST(round(CAST(sum(total_orders) OVER (ORDER BY total_orders DESC, city
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS DECIMAL(30,10))
        / sum(total_orders) OVER (), 2) AS DECIMAL(10,2)) AS cumulative_pct
FROM cities ORDER BY total_orders DESC, city"""

_STATE_REVENUE = STAR_ROWS_CTE + """,
states AS (SELECT min(d_state) AS state, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
           FROM rows GROUP BY lower(strip_accents(d_state)))
"""

STATE_REVENUE_SQL = _STATE_REVENUE + """
SELECT * FROM states ORDER BY total_revenue DESC NULLS LAST, state"""

STATE_REVENUE_SHARE_SQL = _STATE_REVENUE + """
SELECT state, total_revenue,
  CAST(round(CAST(total_revenue * 100 AS DECIMAL(38,10)) / nullif(sum(total_revenue) OVER (), 0), 2)
    AS DECIMAL(10,2)) AS share_pct,
  CASE WHEN total_revenue IS NOT NULL THEN
  CAST(round(CAST(sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS LAST, state
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS DECIMAL(38,10))
        / nullif(sum(total_revenue) OVER (), 0), 2) AS DECIMAL(10,2)) END AS cumulative_pct
FROM states ORDER BY total_revenue DESC NULLS LAST, state"""

TOP_RESTAURANTS_SQL = STAR_ROWS_CTE + """
SELECT d_restaurant AS restaurant_name, CAST(count(*) AS BIGINT) AS total_order
FROM rows GROUP BY 1 ORDER BY total_order DESC, restaurant_name LIMIT 10"""

CATEGORY_ORDERS_SQL = STAR_ROWS_CTE + """
SELECT d_category AS category, CAST(count(*) AS BIGINT) AS total_order
FROM rows GROUP BY 1 ORDER BY total_order DESC, category"""

DISH_ORDERS_SQL = STAR_ROWS_CTE + """
SELECT d_dish AS dish_name, CAST(count(*) AS BIGINT) AS order_count
FROM rows GROUP BY 1 ORDER BY order_count DESC, dish_name"""

CUISINE_PERFORMANCE_SQL = STAR_ROWS_CTE + """
SELECT d_category AS category, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(round(CAST(avg(fact_rating) AS DECIMAL(14,6)), 2) AS DECIMAL(5,2)) AS avg_rating
FROM rows GROUP BY 1 ORDER BY total_orders DESC, category"""

_BANDS = """
CASE WHEN price_inr < 100 THEN 'Under 100'
     WHEN price_inr BETWEEN 100 AND 199 THEN '100 - 199'
     WHEN price_inr BETWEEN 200 AND 299 THEN '200 - 299'
     WHEN price_inr BETWEEN 300 AND 499 THEN '300 - 499'
     ELSE '500+' END"""

PRICE_RANGE_DISTRIBUTION_SQL = STAR_ROWS_CTE + f"""
SELECT {_BANDS} AS price_range, CAST(count(*) AS BIGINT) AS total_orders
FROM fact GROUP BY 1 ORDER BY total_orders DESC, price_range"""

PRICE_RANGE_DISTRIBUTION_CONTIGUOUS_SQL = STAR_ROWS_CTE + """
SELECT CASE WHEN price_inr IS NULL THEN NULL
            WHEN price_inr < 100 THEN 'Under 100' WHEN price_inr < 200 THEN '100 - 199'
            WHEN price_inr < 300 THEN '200 - 299' WHEN price_inr < 500 THEN '300 - 499'
            ELSE '500+' END AS price_range,
       CAST(count(*) AS BIGINT) AS total_orders
FROM fact GROUP BY 1 ORDER BY total_orders DESC, price_range NULLS LAST"""

PRICE_RANGE_SHARE_SQL = STAR_ROWS_CTE + f""",
bands AS (SELECT {_BANDS} AS price_range, CAST(count(*) AS BIGINT) AS total_orders FROM fact GROUP BY 1)
SELECT price_range, total_orders,
  CAST(round(CAST(total_orders * 100 AS DECIMAL(30,10)) / sum(total_orders) OVER (), 2) AS DECIMAL(10,2))
    AS share_pct,
  CAST(round(CAST(sum(total_orders) OVER (ORDER BY total_orders DESC, price_range
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS DECIMAL(30,10))
        / sum(total_orders) OVER (), 2) AS DECIMAL(10,2)) AS cumulative_pct
FROM bands ORDER BY total_orders DESC, price_range"""

RATING_DISTRIBUTION_SQL = STAR_ROWS_CTE + """
SELECT fact_rating AS rating, CAST(count(*) AS BIGINT) AS total_orders
FROM fact GROUP BY 1 ORDER BY rating DESC NULLS LAST"""

RATING_VS_DEMAND_SQL = STAR_ROWS_CTE + """,
per_dish AS (SELECT d_dish, count(*) AS orders, avg(fact_rating) AS mean_rating
             FROM rows GROUP BY 1 HAVING count(fact_rating) > 0)
SELECT CAST(floor(mean_rating) AS INTEGER) AS rating_band, CAST(count(*) AS BIGINT) AS dishes,
       CAST(round(CAST(avg(orders) AS DECIMAL(30,10)), 2) AS DECIMAL(20,2)) AS avg_orders_per_dish
FROM per_dish GROUP BY 1 ORDER BY 1"""

CITY_MONTHLY_TREND_SQL = STAR_ROWS_CTE + """,
named AS (SELECT *, min(d_city) OVER (PARTITION BY lower(strip_accents(d_city))) AS city_name FROM rows)
SELECT city_name AS city, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM named GROUP BY ALL ORDER BY city, year, month"""

TOP_DISHES_PER_CATEGORY_SQL = STAR_ROWS_CTE + """,
counts AS (SELECT d_category AS category, d_dish AS dish_name, CAST(count(*) AS BIGINT) AS total_orders
           FROM rows GROUP BY 1, 2),
dish_rank AS (SELECT *, CAST(row_number() OVER (PARTITION BY category
                          ORDER BY total_orders DESC, dish_name) AS INTEGER) AS rank FROM counts)
SELECT category, rank, dish_name, total_orders FROM dish_rank WHERE rank <= 3 ORDER BY category, rank"""

RESTAURANT_SCORECARD_SQL = STAR_ROWS_CTE + """
SELECT d_restaurant AS restaurant_name, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(CAST(avg(price_inr) AS DECIMAL(30,10)), 2) AS DECIMAL(11,2)) AS avg_price,
       CAST(round(CAST(avg(fact_rating) AS DECIMAL(30,10)), 2) AS DECIMAL(5,2)) AS avg_rating,
       CAST(count(DISTINCT lower(strip_accents(d_city))) AS BIGINT) AS cities
FROM rows GROUP BY 1 ORDER BY total_orders DESC, restaurant_name"""

SHARED_CITY_NAMES_SQL = STAR_ROWS_CTE + """
SELECT min(d_city) AS city,
       CAST(count(DISTINCT CASE WHEN d_state <> '' THEN lower(strip_accents(d_state)) END) AS BIGINT)
         AS states,
       CAST(count(*) AS BIGINT) AS total_orders
FROM rows GROUP BY lower(strip_accents(d_city))
HAVING count(DISTINCT CASE WHEN d_state <> '' THEN lower(strip_accents(d_state)) END) >= 2
ORDER BY city"""


SALES_ROLLUP_SQL = STAR_ROWS_CTE + """,
s AS (SELECT lower(strip_accents(d_state)) AS k, min(d_state) AS state FROM rows GROUP BY 1),
c AS (SELECT lower(strip_accents(d_city)) AS k, min(d_city) AS city FROM rows GROUP BY 1),
l AS (SELECT lower(strip_accents(d_location)) AS k, min(d_location) AS location FROM rows GROUP BY 1)
SELECT s.state, c.city, l.location, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, count(*) AS total_orders, CAST(sum(price_inr) AS DECIMAL(20,2)) AS total_revenue
FROM rows JOIN s ON s.k = lower(strip_accents(d_state)) JOIN c ON c.k = lower(strip_accents(d_city))
          JOIN l ON l.k = lower(strip_accents(d_location))
GROUP BY ROLLUP (1, 2, 3), ROLLUP (4, 5, 6)"""

RESTAURANT_RETENTION_SQL = STAR_ROWS_CTE + """,
active AS (SELECT d_restaurant, d_state, d_city, d_location, date_trunc('month', order_date) AS m, count(*) AS n FROM rows GROUP BY ALL),
dated AS (SELECT *, min(m) OVER (PARTITION BY d_restaurant, d_state, d_city, d_location) AS cohort,
                 max(m) OVER () AS last FROM active),
cohorts AS (SELECT cohort, count(*) AS branches, unnest(range(0, 1 + date_diff('month', cohort, any_value(last)))) AS since
            FROM dated WHERE m = cohort GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(c.since AS INTEGER) AS months_since, c.branches, count(d.n) AS active_branches,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS total_orders,
       CAST(round(CAST(100 * count(d.n) AS DOUBLE) / c.branches + 1e-9, 2) AS DECIMAL(5,2)) AS retention_pct
FROM cohorts c LEFT JOIN dated d ON d.cohort = c.cohort AND date_diff('month', d.cohort, d.m) = c.since
GROUP BY c.cohort, c.since, c.branches"""
