"""DuckDB SQL implementations of the customer feature tables and campaign evaluations."""

OUTCOMES = """
    treated AS (SELECT customer_id FROM campaigns WHERE start_day = 102 AND target_group_flag = 1),
    s AS (SELECT *, (customer_id IN (FROM treated))::int AS w FROM shoppers),
    outcomes AS (
        SELECT s.customer_id, age, location_name, w,
               coalesce(sum(purchase_amt) FILTER (day_num >= 102), 0) AS grams,
               coalesce(sum(discount) FILTER (day_num >= 102), 0) AS given, 28 * grams - given - w AS y,
               round(coalesce(sum(purchase_sum) FILTER (day_num < 102), 0), 6) AS earlier
        FROM s LEFT JOIN receipts r ON r.customer_id = s.customer_id AND day_num BETWEEN 72 AND 108
        GROUP BY 1, 2, 3, 4)"""

CAMPAIGN_FEATURES = f"""
WITH {OUTCOMES},
month AS (
    SELECT customer_id, count(*) AS count_30d, coalesce(sum(purchase_sum), 0) AS sum_30d,
           {", ".join(f"count(*) FILTER (day_num % 7 = {day}) AS wd{day}" for day in range(7))}
    FROM receipts WHERE day_num BETWEEN 72 AND 101 GROUP BY 1),
two_months AS (
    SELECT customer_id, count(*) AS count_60d, coalesce(sum(purchase_sum), 0) AS sum_60d
    FROM receipts WHERE day_num BETWEEN 42 AND 101 GROUP BY 1)
SELECT customer_id, w AS target_group_flag, grams AS target_purchase_amt, given AS target_discount_sum,
       count_30d, sum_30d, count_60d, sum_60d, wd0, wd1, wd2, wd3, wd4, wd5, wd6,
       (wd5 + wd6) / count_30d AS weekend_ratio,
       age, location_name
FROM outcomes FULL JOIN two_months USING (customer_id) LEFT JOIN month USING (customer_id)
"""

UPLIFT_SPLIT_GAINS = f"""
WITH cells AS (
    SELECT coalesce(target_group_flag, 0) AS w, coalesce(28 * target_purchase_amt - target_discount_sum - w, 0) AS y,
           unnest(['age', 'count_30d', 'sum_30d', 'count_60d', 'sum_60d']) AS feature,
           unnest(list_transform([age, count_30d, sum_30d, count_60d, sum_60d], lambda x: coalesce(x, 0))) AS v
    FROM ({CAMPAIGN_FEATURES})),
cuts AS (
    SELECT feature, if(count(DISTINCT v) > 10,
                       quantile_cont(v, [0.03, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.97]),
                       quantile_cont(DISTINCT v, [0.1, 0.5, 0.9])) AS places
    FROM cells GROUP BY 1),
sides AS (
    SELECT feature, threshold, v <= threshold AS is_left, count(*) AS n,
           avg(y) FILTER (w = 1) - avg(y) FILTER (w = 0) AS ate
    FROM cells JOIN (SELECT DISTINCT feature, round(unnest(places), 6) AS threshold FROM cuts) USING (feature)
    GROUP BY 1, 2, 3)
SELECT feature, threshold, abs(l.ate - r.ate) AS gain,
       l.n AS n_left, l.ate AS ate_left, r.n AS n_right, r.ate AS ate_right
FROM sides l JOIN sides r USING (feature, threshold) WHERE l.is_left AND NOT r.is_left AND gain IS NOT NULL
"""

SHOPPER_FEATURE_MART = f"""
WITH recent AS (
    SELECT * FROM receipts WHERE transaction_datetime >= '2019-02-17' AND transaction_datetime < '2019-03-19'),
weekdays AS (
    SELECT customer_id,
           {", ".join(f"count(*) FILTER (isodow(transaction_datetime) = {day + 1}) AS dw{day}" for day in range(7))},
           (dw5 + dw6) / count(*) AS weekend_ratio
    FROM recent GROUP BY 1),
stores AS (
    SELECT customer_id, store_id AS favourite_store_id FROM recent WHERE store_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id DESC) = 1),
targets AS (
    SELECT m.customer_id, target_group_flag AS treatment_flg, count(receipt_id) AS target_count,
           0.2 * coalesce(sum(purchase_sum), 0) - 0.1 * coalesce(sum(discount), 0) - 1.5
               * target_group_flag AS target_profit
    FROM (SELECT DISTINCT * FROM campaigns WHERE experiment_id = 'offer_102') m
    LEFT JOIN receipts r ON r.customer_id = m.customer_id AND day_num >= start_day AND day_num < start_day
        + n_offer_days
    GROUP BY 1, 2),
mart AS (
    SELECT * FROM weekdays FULL JOIN stores USING (customer_id)
    FULL JOIN (SELECT customer_id, age, gender FROM shoppers) USING (customer_id) FULL JOIN targets USING (customer_id))
SELECT *, coalesce(avg(target_profit) OVER peers, avg(target_profit) OVER ()) AS gender_profit,
       coalesce(avg(target_count) OVER peers, avg(target_count) OVER ()) AS gender_count
FROM mart WINDOW peers AS (PARTITION BY gender ROWS BETWEEN UNBOUNDED PRECEDING
    AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

PURCHASE_WINDOW_FEATURES = """
SELECT customer_id, lookback_days, count(*) AS n_receipts, coalesce(sum(purchase_sum), 0) AS spend_sum,
       min(purchase_sum) AS spend_min, max(purchase_sum) AS spend_max, avg(purchase_sum) AS spend_mean,
       coalesce(sum(discount), 0) AS discount_sum, min(day_num) AS first_day, max(day_num) AS last_day,
       (max(day_num) - min(day_num)) / nullif(count(*) - 1, 0) AS mean_interval, 102 - max(day_num) AS days_since_last
FROM receipts JOIN (VALUES (5), (15), (50), (100)) AS windows(lookback_days) ON day_num BETWEEN 102 - lookback_days
    AND 101
GROUP BY 1, 2
"""

SHOPPER_ENCODING = """
WITH fitting AS (
    SELECT * FROM shoppers WHERE customer_id IN (SELECT customer_id FROM campaigns WHERE experiment_id = 'offer_102')),
codes AS (
    SELECT location_name, row_number() OVER (ORDER BY min(customer_id)) - 1 AS location_code
    FROM fitting WHERE location_name IS NOT NULL GROUP BY 1)
SELECT customer_id, coalesce(age, 0)::double AS age_zero, coalesce(age, (SELECT avg(age) FROM fitting)) AS age_mean,
       coalesce(age, (SELECT quantile_cont(age::double, 0.5) FROM fitting)) AS age_median,
       coalesce(gender, (SELECT gender FROM fitting WHERE gender IS NOT NULL GROUP BY 1
           ORDER BY count(*) DESC, 1 LIMIT 1))
           AS gender_mode,
       (gender IS NOT DISTINCT FROM 0)::int AS is_gender_0, (gender IS NOT DISTINCT FROM 1)::int AS is_gender_1,
       location_code
FROM shoppers LEFT JOIN codes USING (location_name)
"""

UPLIFT_CURVE = f"""
WITH {OUTCOMES},
ranked AS (
    SELECT w, y, count(*) OVER () AS n, row_number() OVER (ORDER BY age NULLS LAST, customer_id) AS place,
           row_number() OVER (PARTITION BY w ORDER BY age NULLS LAST, customer_id) AS arm_place
    FROM outcomes)
SELECT cutoff_pct, n_top, avg(y) FILTER (w = 1 AND place <= n_top)
    - avg(y) FILTER (w = 0 AND place <= n_top) AS uplift_overall,
       avg(y) FILTER (w = 1 AND arm_place <= n_top) - avg(y) FILTER (w = 0 AND arm_place <= n_top) AS uplift_per_arm,
       uplift_overall * n_top AS cumulative_gain
FROM (SELECT *, pct::int AS cutoff_pct, n * pct // 100 AS n_top FROM ranked, range(1, 101) AS cutoffs(pct))
GROUP BY 1, 2
"""

OUTCOME_BY_SPEND_DECILE = f"""
WITH {OUTCOMES},
deciles AS (SELECT quantile_cont(earlier, {[step / 10 for step in range(11)]}::double[]) AS cuts FROM outcomes),
binned AS (
    SELECT *, greatest(len(list_filter(edges, lambda edge: edge < earlier)), 1)::int AS bin_no
    FROM outcomes, (SELECT list_sort(list_distinct(list_transform(cuts, lambda cut: round(cut, 6)))) AS edges
        FROM deciles))
SELECT bin_no, w, edges[bin_no] AS edge_low, coalesce(edges[bin_no + 1], edges[1]) AS edge_high, count(*) AS n_shoppers,
       avg(y) AS mean_y
FROM binned GROUP BY ALL
"""

NEW_BUYERS = """
SELECT customer_id, min(day_num) AS first_day, count(*) AS n_receipts, coalesce(sum(purchase_sum), 0) AS spend,
       customer_id IN (SELECT customer_id FROM shoppers) AS has_profile,
       customer_id IN (SELECT customer_id FROM campaigns WHERE start_day = 102 AND target_group_flag = 1) AS treated
FROM receipts
WHERE day_num BETWEEN 102 AND 108 AND customer_id NOT IN (SELECT customer_id FROM receipts WHERE day_num < 102)
GROUP BY 1
"""
