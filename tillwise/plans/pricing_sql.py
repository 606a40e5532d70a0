"""DuckDB SQL implementations of the price analytics and streaming tables."""

SAME_WEEK = (
    "w.sku = t.sku AND w.year_num = year(t.dates) AND w.week_num = week(t.dates)"
)
PULLS = "pulls AS (SELECT DISTINCT * FROM sku_transactions WHERE action_id IN (1, 2, 3) AND bought IN (0, 1))"

PRICE_FEATURE_TABLE = f"""
WITH t AS (SELECT DISTINCT * FROM sku_transactions),
sku_days AS (
    SELECT sku, dates, avg(price) AS day_price,
           {", ".join(f"lag(avg(price), {offset}) OVER days AS lag_{offset}" for offset in range(1, 13))}
    FROM t GROUP BY 1, 2 WINDOW days AS (PARTITION BY sku ORDER BY dates)),
user_days AS (
    SELECT user_id, dates, min(avg(price)) OVER six AS user_min, max(avg(price)) OVER six AS user_max,
           avg(avg(price)) OVER six AS user_mean
    FROM t GROUP BY 1, 2 WINDOW six AS (PARTITION BY user_id ORDER BY dates ROWS 5 PRECEDING)),
cuts AS (SELECT sku, list(dates ORDER BY dates)[7 * (count(*) - 1) // 10 + 1] AS last_training_day FROM t GROUP BY 1)
SELECT tr_id, t.dates, t.sku, sku_days.* EXCLUDE (sku, dates), user_min, user_max, user_mean,
       year(t.dates)::int AS year_num,
       week(t.dates)::int AS week_num, (t.dates - DATE '2018-01-01') / 698 AS time_scaled,
       discount, ret_net_1_price, ret_net_2_price, ret_net_3_price, t.dates <= last_training_day AS is_train
FROM t JOIN sku_days USING (sku, dates) JOIN cuts USING (sku) LEFT JOIN user_days USING (user_id, dates)
LEFT JOIN sku_weeks w ON {SAME_WEEK}
"""

UNDISCOUNTED_PRICES = f"""
SELECT sku, dates, count(*) AS n_rows, min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price,
       min(true_price) AS min_true_price, avg(true_price) AS avg_true_price, max(true_price) AS max_true_price
FROM (
    SELECT t.*, CASE WHEN coalesce(discount, 0) < 1 THEN price / (1 - coalesce(discount, 0)) END AS true_price
    FROM sku_transactions t LEFT JOIN sku_weeks w ON {SAME_WEEK})
GROUP BY 1, 2
"""

CATALOG_PRICE_SUMMARY = """
WITH offers AS (
    SELECT *, CASE WHEN l_quantity > 0 AND NOT isnan(l_extendedprice / l_quantity) THEN l_extendedprice
        / l_quantity END AS unit
    FROM lineitem JOIN part ON l_partkey = p_partkey),
kinds AS (SELECT p_type, count(DISTINCT l_suppkey) AS vendors, count(DISTINCT p_brand) AS brands FROM offers GROUP BY 1)
SELECT p_partkey, o.p_type AS product_group, min(unit) AS min_price, max(unit) AS max_price,
       vendors AS group_vendors, brands AS group_brands
FROM offers o JOIN kinds k ON o.p_type IS NOT DISTINCT FROM k.p_type GROUP BY ALL
"""

BUYER_SEGMENTS = """
SELECT user_id, count(*) AS n_purchases, count(DISTINCT sku) AS n_skus,
       CASE WHEN count(*) <= 74 THEN 'light' WHEN count(*) <= 200 THEN 'regular'
            WHEN count(*) BETWEEN 350 AND 500 THEN 'heavy' ELSE 'other' END AS segment
FROM sku_transactions WHERE bought = 1 AND user_id IS NOT NULL GROUP BY 1
"""

SEASONAL_PROFILE = """
SELECT sku, cycle, phase, count(*) AS n_rows, avg(price) AS mean_price
FROM (
    SELECT sku, price, unnest(['month', 'week', 'weekday', 'year_month', 'year_week']) AS cycle,
           unnest([strftime(dates, '%m'), strftime(dates, '%V'), (isodow(dates) - 1)::varchar,
                   strftime(dates, '%Y-%m'), strftime(dates, '%Y-%V')]) AS phase
    FROM sku_transactions WHERE price IS NOT NULL)
GROUP BY ALL
"""

PRICE_FORWARD_FILL = """
SELECT tr_id, sku, dates, last_value(price IGNORE NULLS) OVER (PARTITION BY sku ORDER BY dates, tr_id) AS filled_price,
       price IS NULL AND filled_price IS NOT NULL AS was_filled
FROM (SELECT DISTINCT * FROM sku_transactions)
"""

PRICE_SERIES_GAPS = """
WITH gaps AS (
    SELECT sku, dates, dates - lag(dates) OVER (PARTITION BY sku ORDER BY dates) AS gap, count(*) AS n,
           count(price) AS priced
    FROM sku_transactions GROUP BY 1, 2)
SELECT sku, sum(n)::bigint AS n_rows, sum(n - priced)::bigint AS null_prices, null_prices / n_rows AS null_share,
       count(*) AS n_days, max(dates) AS last_date, max(gap)::int AS max_gap, median(gap::double) AS median_gap
FROM gaps GROUP BY 1
"""

CUMULATIVE_REGRET = f"""
WITH {PULLS},
valued AS (SELECT *, avg(bought) OVER (PARTITION BY sku, action_id) AS worth FROM pulls),
losses AS (SELECT *, max(worth) OVER (PARTITION BY sku) - worth AS loss FROM valued)
SELECT tr_id, sku, action_id, row_number() OVER steps AS step,
       coalesce(sum(loss) OVER (steps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS regret
FROM losses WINDOW steps AS (PARTITION BY sku ORDER BY dates, tr_id)
"""

FLAT_CLEANING = """
WITH kept AS (
    SELECT *, CASE WHEN life_sq = 0 OR life_sq > full_sq THEN 0.62 * full_sq ELSE life_sq END AS living,
           quantile_cont(price, 0.995) OVER () AS bound
    FROM flats WHERE full_sq > 1)
SELECT flat_id, full_sq, living AS life_sq, coalesce(living, avg(living) OVER ()) AS life_sq_imputed,
       if(build_year > 2014, 2014, build_year) AS build_year, if(price > bound, bound, price) AS price
FROM kept
"""

TOP_FLATS = """
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY measure DESC, flat_id)::int AS rank, flat_id,
       measure
FROM (
    SELECT flat_id, unnest(['dearest', 'largest', strftime(sold_on, '%Y-%m')]) AS list_name,
           unnest([price, full_sq, price]) AS measure, unnest([10, 5, 1]) AS places
    FROM flats)
WHERE measure IS NOT NULL QUALIFY rank <= places
"""

CATALOG_CODE_GROUPS = """
SELECT *, count(*) OVER parent AS parent_codes, (sum(n_products) OVER parent)::bigint AS parent_products
FROM (
    SELECT p_name AS code, p_name[:3] AS parent_code, count(*) AS n_products,
           count(*) FILTER (starts_with(p_brand, 'Brand#1')) AS n_matching
    FROM part WHERE p_name IS NOT NULL GROUP BY p_name)
WINDOW parent AS (PARTITION BY parent_code)
"""
