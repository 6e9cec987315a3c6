"""Reference SQL (DuckDB dialect) restating the clean table and fact rows.

These statements say what the Spark jobs compute, over the same Parquet
tables registered as views under their own names. They are used by tests to
check the jobs; they are not used to compute anything. Text equality is
approximated by ``lower(strip_accents(...))``, which agrees with Unicode
primary strength on the spellings the order data uses.
"""


def _key(col):
    return f"lower(strip_accents(trim(coalesce({col}, ''), ' ')))"


_TEXT = ["state", "city", "restaurant_name", "location", "category", "dish_name"]
_ALL = ["state", "city", "order_date", "restaurant_name", "location", "category", "dish_name",
        "price_inr", "rating", "rating_count"]

def clean_rows_cte(source: str = "order_rows") -> str:
    """CTEs ``keyed, ranked, clean, fact`` over the staged rows in ``source``."""
    return f"""
keyed AS (
  SELECT *,
    {_key('state')} AS k_state, {_key('city')} AS k_city,
    coalesce(CAST(order_date AS VARCHAR), '') AS k_date,
    {_key('restaurant_name')} AS k_restaurant, {_key('location')} AS k_location,
    {_key('category')} AS k_category, {_key('dish_name')} AS k_dish,
    coalesce(price_inr, 0) AS k_price, coalesce(rating, 0) AS k_rating,
    coalesce(rating_count, 0) AS k_rating_count,
    {' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in _ALL)} AS null_count
  FROM {source}
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY k_state, k_city, k_date, k_restaurant, k_location, k_category, k_dish,
                 k_price, k_rating, k_rating_count
    ORDER BY null_count, {', '.join(f'{c} ASC NULLS LAST' for c in _ALL)}) AS rn
  FROM keyed
),
clean AS (
  SELECT trim(state, ' ') AS state, trim(city, ' ') AS city, order_date,
         trim(restaurant_name, ' ') AS restaurant_name, trim(location, ' ') AS location,
         trim(category, ' ') AS category, trim(dish_name, ' ') AS dish_name,
         price_inr, rating, rating_count
  FROM ranked WHERE rn = 1
),
fact AS (
  SELECT *, CAST(rating AS DECIMAL(4,2)) AS fact_rating FROM clean
  WHERE order_date IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _TEXT)}
)"""


CLEAN_ROWS_CTE = clean_rows_cte()

# Clean rows plus the fact rows with each text column's dimension spelling
# (the code-point-smallest clean spelling equal to it) and the location
# member's display parts.
STAR_ROWS_CTE = "WITH " + CLEAN_ROWS_CTE + """,
loc AS (
  SELECT lower(strip_accents(state)) AS ks, lower(strip_accents(city)) AS kc,
         lower(strip_accents(location)) AS kl,
         min(state) AS d_state, min(city) AS d_city, min(location) AS d_location
  FROM clean GROUP BY ALL
),
rest AS (SELECT lower(strip_accents(restaurant_name)) AS k, min(restaurant_name) AS d
         FROM clean WHERE restaurant_name IS NOT NULL GROUP BY 1),
cat AS (SELECT lower(strip_accents(category)) AS k, min(category) AS d
        FROM clean WHERE category IS NOT NULL GROUP BY 1),
dish AS (SELECT lower(strip_accents(dish_name)) AS k, min(dish_name) AS d
         FROM clean WHERE dish_name IS NOT NULL GROUP BY 1),
rows AS (
  SELECT f.*, loc.d_state, loc.d_city, loc.d_location, rest.d AS d_restaurant,
         cat.d AS d_category, dish.d AS d_dish
  FROM fact f
  JOIN loc ON loc.ks = lower(strip_accents(f.state)) AND loc.kc = lower(strip_accents(f.city))
          AND loc.kl = lower(strip_accents(f.location))
  JOIN rest ON rest.k = lower(strip_accents(f.restaurant_name))
  JOIN cat ON cat.k = lower(strip_accents(f.category))
  JOIN dish ON dish.k = lower(strip_accents(f.dish_name))
)
"""
