"""DuckDB SQL implementations of the table profiles."""

_FLAT_COLUMNS = [
    "full_sq",
    "life_sq",
    "floor_num",
    "num_room",
    "build_year",
    "apartment_condition",
    "price",
]
_FLAT_CELLS = f"""
    cells AS (
        SELECT flat_id, unnest({_FLAT_COLUMNS}) AS column_name, unnest(range({len(_FLAT_COLUMNS)})) AS place,
               unnest([{", ".join(_FLAT_COLUMNS)}]::double[]) AS v
        FROM flats)"""

DAILY_RECEIPT_PROFILE = """
SELECT day_num, count(*) AS n_receipts, count(DISTINCT customer_id) AS n_customers,
       min(purchase_amt) AS amt_min, avg(purchase_amt) AS amt_mean, max(purchase_amt) AS amt_max,
       min(purchase_sum) AS sum_min, avg(purchase_sum) AS sum_mean, max(purchase_sum) AS sum_max,
       coalesce(sum(discount), 0) AS discount_total, avg(discount) AS discount_mean
FROM receipts GROUP BY 1
"""

RECEIPT_HISTOGRAM = """
WITH extent AS (SELECT min(purchase_sum) AS lo, max(purchase_sum) AS hi, count(purchase_sum) AS n FROM receipts),
filled AS (
    SELECT if(purchase_sum = hi, 49, floor(50 * (purchase_sum - lo) / (hi - lo))) AS bin, count(*) AS found
    FROM receipts, extent WHERE purchase_sum IS NOT NULL GROUP BY 1)
SELECT b::int AS bin_no, lo + b * (hi - lo) / 50 AS edge_low, lo + (b + 1) * (hi - lo) / 50 AS edge_high,
       coalesce(found, 0) AS n_receipts, n_receipts / n AS share
FROM extent, range(50) AS bins(b) LEFT JOIN filled ON bin = b WHERE n > 0
"""

FLAT_COLUMN_PROFILE = f"""
WITH {_FLAT_CELLS}
SELECT column_name, count(v) AS n_values, count(*) - count(v) AS n_missing, n_missing / count(*) AS missing_share,
       count(DISTINCT v) AS n_distinct, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value,
       first(v ORDER BY frequency DESC, v) AS top_value
FROM (SELECT *, count(v) OVER (PARTITION BY column_name, v) AS frequency FROM cells) GROUP BY 1
"""

FLAT_CORRELATIONS = f"""
WITH {_FLAT_CELLS}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_rows,
       CASE WHEN isfinite(corr(a.v, b.v)) THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b ON a.flat_id = b.flat_id AND a.place < b.place GROUP BY 1, 2
"""

LABEL_SCORE_CONCORDANCE = """
WITH cells AS (
    SELECT partition_type, label, served_score AS s, count(*) AS n FROM judged_docs WHERE s IS NOT NULL GROUP BY ALL)
SELECT partition_type, sum(if(a.label = b.label AND a.s = b.s, a.n, 0))::bigint AS n_docs,
       sum(if(a.label > b.label AND a.s > b.s, a.n * b.n, 0))::bigint AS concordant,
       sum(if(a.label > b.label AND a.s < b.s, a.n * b.n, 0))::bigint AS discordant,
       (concordant - discordant)
           / nullif(sqrt(sum(if(a.label > b.label, a.n * b.n, 0)) * sum(if(a.s > b.s, a.n * b.n, 0))), 0) AS tau_b
FROM cells a JOIN cells b USING (partition_type) GROUP BY 1
"""

TITLE_TEXT_PROFILE = r"""
SELECT title_type, genre_name, count(*) AS n_titles, count(*) / any_value(of_type) AS share,
       count(description) AS n_described,
       avg(length(description)) AS mean_chars,
       avg(len(regexp_extract_all(description, '[^\pZ\t-\r\x{85}]+'))) AS mean_words
FROM (
    SELECT *, unnest(list_distinct(genre)) AS genre_name
    FROM (SELECT *, count(*) OVER (PARTITION BY title_type) AS of_type FROM titles))
GROUP BY 1, 2
"""

RETURNING_BUYERS = """
SELECT store_id, count(*) AS n_returning
FROM (SELECT store_id FROM receipts GROUP BY store_id, customer_id HAVING min(day_num) < 102 AND max(day_num) >= 102)
GROUP BY store_id
"""

TITLE_INITIALS = """
SELECT title_name[:1] AS initial, count(*) AS n_titles,
       count(*) FILTER (starts_with(title_name, 'The ')) AS n_with_article, avg(length(title_name)) AS mean_chars
FROM titles GROUP BY initial
"""

_OVERLAP = """
SELECT '{0}' AS left_table, '{2}' AS right_table, count(l) AS n_left, count(r) AS n_right,
       count(*) FILTER (l = r) AS n_both, n_left - n_both AS n_left_only, n_right - n_both AS n_right_only
FROM (SELECT DISTINCT {1} AS l FROM {0}) FULL JOIN (SELECT DISTINCT {3} AS r FROM {2}) ON l = r
"""

KEY_OVERLAP = f"""
{_OVERLAP.format("shoppers", "customer_id", "receipts", "customer_id")}
UNION ALL {_OVERLAP.format("shoppers", "customer_id", "campaigns", "customer_id")}
UNION ALL {_OVERLAP.format("sku_weeks", "sku", "sku_transactions", "sku")}
UNION ALL {_OVERLAP.format("part", "p_partkey", "lineitem", "l_partkey")}
"""
