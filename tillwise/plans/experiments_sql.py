"""DuckDB SQL implementations of the experiment analyses."""

from statistics import NormalDist

_normal_quantile = NormalDist().inv_cdf


def _simpson_integral(integrand: str, low: str, high: str, steps: int = 2000) -> str:
    """Return SQL that integrates an expression in `u` using Simpson's rule.

    Probabilities are computed by numerical integration to keep them independent of the library's implementation.
    """
    step = f"(({high}) - ({low})) / {steps}"
    weight = f"CASE WHEN k IN (0, {steps}) THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END"
    value = integrand.format(u=f"(({low}) + k * {step})")
    return f"(list_sum(list_transform(range({steps + 1}), lambda k: {weight} * {value})) * {step} / 3)"


def _normal_upper_tail(z: str) -> str:
    return _simpson_integral(
        "exp(-{u} * {u} / 2) / sqrt(2 * pi())",
        f"greatest({z}, -9)",
        f"greatest({z}, 0) + 9",
    )


def _normal_p_value(z: str) -> str:
    return f"CASE WHEN {z} IS NOT NULL THEN greatest(2 * {_normal_upper_tail(f'abs({z})')}, 1e-12) END"


def student_p(t: str, dof: str, steps: int = 2000) -> str:
    start = f"atan(abs({t}) / sqrt({dof}))"
    tail = _simpson_integral(
        f"pow(abs(cos({{u}})), {dof} - 1)",
        start,
        f"least(pi() / 2, {start} + 9 / sqrt({dof}))",
        steps,
    )
    scale = f"2 * exp(lgamma(({dof} + 1) / 2) - lgamma(({dof}) / 2)) / sqrt(pi())"
    return f"CASE WHEN {t} IS NOT NULL THEN greatest({scale} * {tail}, 1e-12) END"


def t_test_ctes(source: str, keys: str) -> str:
    """Return CTEs that run Student's t-test on `v` for each group of `source`. The final CTE is named `tests`."""
    arm_aggregates = ", ".join(
        f"""count(v) FILTER ({condition}) AS n_{arm}, avg(v) FILTER ({condition}) AS mean_{arm},
            var_samp(v) FILTER ({condition}) * (min(v) FILTER ({condition}) < max(v) FILTER ({condition}))::int AS var_{arm}"""
        for arm, condition in (("control", "NOT pilot"), ("pilot", "pilot"))
    )
    return f"""
    arms AS (SELECT {keys}, {arm_aggregates} FROM {source} GROUP BY {keys}),
    tests AS (
        SELECT *, n_control + n_pilot - 2 AS dof,
               sqrt(((n_control - 1) * var_control + (n_pilot - 1) * var_pilot) / dof * (1 / n_control + 1 / n_pilot))
                   AS std_error,
               CASE WHEN std_error IS NOT NULL THEN mean_pilot - mean_control END AS difference,
               difference / nullif(std_error, 0) AS t_stat
        FROM arms)"""


def _cuped_theta(value: str, covariate: str) -> str:
    window = "OVER (PARTITION BY experiment_id)"
    return f"""CASE WHEN min({covariate}) {window} < max({covariate}) {window}
        THEN covar_samp({covariate}, {value}) {window} / var_pop({covariate}) {window} ELSE 0 END"""


MEMBERS = """
    members AS (
        SELECT DISTINCT experiment_id, customer_id, target_group_flag = 1 AS pilot, start_day, n_offer_days
        FROM campaigns),
    covered AS (
        SELECT m.experiment_id, m.pilot, r.* FROM members m JOIN receipts r USING (customer_id)
        WHERE day_num >= start_day AND day_num < start_day + n_offer_days),
    totals AS (
        SELECT experiment_id, m.customer_id, pilot,
               coalesce(sum(purchase_sum) FILTER (day_num >= start_day), 0) AS spend,
               count(receipt_id) FILTER (day_num >= start_day) AS purchases,
               count(purchase_sum) FILTER (day_num >= start_day) AS checks,
               coalesce(sum(purchase_sum) FILTER (day_num < start_day), 0) AS pre_spend,
               count(purchase_sum) FILTER (day_num < start_day) AS pre_checks
        FROM members m LEFT JOIN receipts r ON r.customer_id = m.customer_id
             AND day_num >= start_day - n_offer_days AND day_num < start_day + n_offer_days
        GROUP BY ALL)"""

_PAIRS = """
    seen AS (
        SELECT *, row_number() OVER (PARTITION BY experiment_id, pilot
            ORDER BY transaction_datetime, receipt_id) AS look
        FROM (SELECT DISTINCT * FROM covered WHERE purchase_amt IS NOT NULL)),
    pairs AS (
        SELECT experiment_id, look, p.purchase_amt AS of_pilot, c.purchase_amt AS of_control
        FROM seen p JOIN seen c USING (experiment_id, look) WHERE p.pilot AND NOT c.pilot)"""


def md5_modulo(expr: str, modulus: int) -> str:
    hex_digits = f"list_transform(string_split(md5({expr}), ''), lambda d: strpos('0123456789abcdef', d) - 1)"
    return (
        f"(list_reduce({hex_digits}, lambda so_far, d: (so_far * 16 + d) % {modulus}))"
    )


DAILY_SALES_METRICS = """
WITH days AS (
    SELECT o_orderdate::date AS sale_date, coalesce(sum(cost), 0) AS revenue, count(DISTINCT l_orderkey) AS sales,
           count(cost) AS items
    FROM (SELECT *, CASE WHEN NOT isnan(l_extendedprice) THEN l_extendedprice END AS cost FROM lineitem)
    JOIN orders ON l_orderkey = o_orderkey WHERE l_returnflag IN ('A', 'N') GROUP BY 1)
SELECT d::date AS sale_date, coalesce(revenue, 0) AS revenue, coalesce(sales, 0) AS number_purchases,
       coalesce(revenue / sales, 0) AS average_check, coalesce(items / sales, 0) AS average_number_items
FROM range(DATE '1995-01-01', DATE '2002-01-01', INTERVAL 1 DAY) AS calendar(d)
LEFT JOIN days ON days.sale_date = d::date
"""

DAILY_ARM_REVENUE = f"""
WITH {MEMBERS}
SELECT experiment_id, day_num, count(*) FILTER (NOT pilot) AS receipts_control,
       count(*) FILTER (pilot) AS receipts_pilot,
       coalesce(sum(purchase_sum) FILTER (NOT pilot), 0) AS revenue_control,
       coalesce(sum(purchase_sum) FILTER (pilot), 0) AS revenue_pilot
FROM covered GROUP BY ALL
"""

WEEKLY_METRIC_QUANTILES = """
WITH bought AS (
    SELECT customer_id, floor(day_num / 7)::int AS week_no, avg(purchase_sum) AS mean FROM receipts GROUP BY ALL),
weeks AS (
    SELECT w.week_no, count(b.customer_id) AS n_buyers, list_sort(list(coalesce(mean, 0))) AS ascending
    FROM (SELECT DISTINCT week_no FROM bought) w JOIN shoppers s ON true
    LEFT JOIN bought b ON b.week_no = w.week_no AND b.customer_id = s.customer_id GROUP BY 1)
SELECT week_no, level_pct, n_buyers, ascending[(len(ascending) * level_pct + 99) // 100] AS quantile_value
FROM weeks, (VALUES (50), (90), (95), (99)) AS levels(level_pct)
"""

SAMPLE_SIZE_GRID = f"""
WITH spend AS (
    SELECT coalesce(sum(purchase_sum), 0) AS v FROM shoppers s
    LEFT JOIN receipts r ON r.customer_id = s.customer_id AND day_num BETWEEN 42 AND 48 GROUP BY s.customer_id),
rates(pct, two_sided, one_sided) AS (
    VALUES {", ".join(f"({pct}, {_normal_quantile(1 - pct / 200)}::double, {_normal_quantile(1 - pct / 100)}::double)" for pct in (5, 10, 15, 20))})
SELECT e::int AS effect_pct, a.pct AS alpha_pct, b.pct AS beta_pct, mean_spend, std_spend,
       ceil((a.two_sided + b.one_sided) ** 2 * 2 * std_spend ** 2 / nullif(mean_spend * e / 100, 0) ** 2)::bigint
           AS sample_size
FROM (SELECT avg(v) AS mean_spend, stddev_pop(v) AS std_spend FROM spend), range(1, 11) AS effects(e), rates a, rates b
"""

EXPERIMENT_SENSITIVITY = f"""
WITH {MEMBERS},
controls AS (
    SELECT experiment_id, count(*) AS n_control, avg(spend) AS mean_spend, stddev_pop(spend) AS std_spend,
           std_spend * sqrt(2 / n_control) AS s
    FROM totals WHERE NOT pilot GROUP BY 1),
shifts AS (SELECT *, abs(mean_spend) * e / 100 / nullif(s, 0) AS d FROM controls, range(1, 11) AS effects(e))
SELECT experiment_id, e::int AS effect_pct, n_control, mean_spend, std_spend, {_normal_quantile(0.975) + _normal_quantile(0.8)} * s AS mde,
       CASE WHEN s > 0 THEN greatest({_normal_upper_tail(f"d - {_normal_quantile(0.975)}")} - {_normal_upper_tail(f"d + {_normal_quantile(0.975)}")},
           1e-9) END
           AS type_two_error
FROM shifts
"""

EXPERIMENT_ASSIGNMENT = f"""
WITH placed AS (SELECT customer_id, {md5_modulo("customer_id || 'salt1'", 6)}::int AS slot FROM shoppers)
SELECT customer_id, coalesce(name, 'none') AS experiment_id, slot,
       ['control', 'pilot'][{md5_modulo("customer_id || name || 'salt2'", 2)} + 1] AS arm
FROM placed LEFT JOIN (VALUES ('exp_1', 1), ('exp_2', 1), ('exp_3', 3)) AS running(name, last_slot) ON slot <= last_slot
"""

EXPERIMENT_REPORT = f"""
WITH {MEMBERS},
metrics AS (
    SELECT experiment_id, pilot, unnest(['spend', 'purchases', 'conversion', 'buyer_spend']) AS metric,
           unnest([spend, purchases, (purchases > 0)::int, CASE WHEN purchases > 0 THEN spend END]) AS v
    FROM totals),
{t_test_ctes("metrics", "experiment_id, metric")},
welch AS (
    SELECT *, var_control / n_control AS a, var_pilot / n_pilot AS b, difference / nullif(sqrt(a + b), 0) AS welch_t,
           (a + b) ** 2 / nullif(a * a / (n_control - 1) + b * b / (n_pilot - 1), 0) AS welch_df
    FROM tests),
judged AS (
    SELECT *, {student_p("t_stat", "dof")} AS student_p, {student_p("welch_t", "welch_df")} AS welch_p FROM welch)
SELECT experiment_id, metric, n_control, n_pilot, mean_control, mean_pilot, t_stat AS student_t, student_p,
       welch_t, welch_df, welch_p, coalesce(student_p < 0.05, false) AS has_effect
FROM judged
"""

ARM_BALANCE = f"""
WITH {MEMBERS}
SELECT experiment_id, pilot, gender, count(*) AS n_members,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_id, pilot) AS share
FROM members LEFT JOIN shoppers USING (customer_id) GROUP BY 1, 2, 3
"""

ZERO_PADDED_TEST = f"""
WITH {MEMBERS},
metrics AS (
    SELECT experiment_id, pilot, coalesce(sum(discount), 0) AS v
    FROM members LEFT JOIN covered USING (experiment_id, pilot, customer_id) GROUP BY 1, 2, customer_id),
{t_test_ctes("metrics", "experiment_id")}
SELECT experiment_id, n_control, n_pilot, mean_control, mean_pilot, t_stat, {student_p("t_stat", "dof")} AS p_value
FROM tests
"""

CONVERSION_INTERVALS = f"""
WITH {MEMBERS}
SELECT experiment_id, if(pilot, 'pilot', 'control') AS arm, count(*) AS n_members,
       count(*) FILTER (purchases > 0) AS n_converted, n_converted / n_members AS rate,
       greatest(rate - 1.96 * sqrt(rate * (1 - rate) / n_members), 0) AS ci_low,
       least(rate + 1.96 * sqrt(rate * (1 - rate) / n_members), 1) AS ci_high
FROM totals GROUP BY 1, 2
"""

MANN_WHITNEY_TEST = f"""
WITH {MEMBERS},
ranked AS (
    SELECT experiment_id, pilot, count(*) OVER (PARTITION BY experiment_id, round(spend, 6)) AS tied,
           rank() OVER (PARTITION BY experiment_id ORDER BY round(spend, 6)) + (tied - 1) / 2 AS mid_rank
    FROM totals),
sums AS (
    SELECT experiment_id, count(*) FILTER (NOT pilot) AS n_control, count(*) FILTER (pilot) AS n_pilot, count(*) AS n,
           sum(if(pilot, mid_rank, 0)) - n_pilot * (n_pilot + 1) / 2 AS u_pilot, n_control * n_pilot AS m,
           CASE WHEN m > 0 AND max(tied) < n THEN greatest(abs(u_pilot - m / 2) - 0.5, 0)
               / sqrt(m / 12 * (n + 1 - sum(tied * tied - 1) / (n * (n - 1)))) END AS z_stat
    FROM ranked GROUP BY 1)
SELECT experiment_id, n_control, n_pilot, u_pilot, z_stat, {_normal_p_value("z_stat")} AS p_value FROM sums
"""

BUCKET_TEST = f"""
WITH {MEMBERS},
placed AS (SELECT *, {md5_modulo("customer_id || 'bucket'", 100)} AS bucket FROM totals),
buckets AS (
    SELECT experiment_id, pilot, b, sum(if(bucket = b, spend, 0)) * 100 / count(*) AS v
    FROM placed, range(100) AS every(b) GROUP BY 1, 2, 3),
{t_test_ctes("buckets", "experiment_id")}
SELECT experiment_id, mean_control, mean_pilot, t_stat, {student_p("t_stat", "dof")} AS p_value FROM tests
WHERE dof = 198
"""

CUPED_METRIC = f"""
WITH {MEMBERS}
SELECT experiment_id, customer_id, spend, pre_spend, {_cuped_theta("spend", "pre_spend")} AS theta,
       spend - theta * pre_spend AS spend_cuped
FROM totals
"""

CUPED_TEST = f"""
WITH {MEMBERS},
metrics AS (
    SELECT experiment_id, pilot, unnest(['raw', 'cuped']) AS metric, unnest([spend, spend - theta * pre_spend]) AS v
    FROM (SELECT *, {_cuped_theta("spend", "pre_spend")} AS theta FROM totals)),
{t_test_ctes("metrics", "experiment_id, metric")}
SELECT experiment_id, metric, n_control, n_pilot, difference, std_error, t_stat, {student_p("t_stat", "dof")} AS p_value
FROM tests
"""

RATIO_METRIC_TESTS = f"""
WITH {MEMBERS},
metrics AS (
    SELECT experiment_id, pilot, 'receipt' AS method, purchase_sum AS v FROM covered
    UNION ALL SELECT experiment_id, pilot, 'receipt', NULL FROM members
    UNION ALL SELECT experiment_id, pilot, 'user_mean', spend / nullif(checks, 0) FROM totals),
{t_test_ctes("metrics", "experiment_id, method")},
ratios AS (
    SELECT experiment_id, pilot, sum(spend) / sum(checks) AS ratio,
           (var_pop(spend) + ratio ** 2 * var_pop(checks) - 2 * ratio * covar_samp(spend, checks)) / avg(checks) ** 2
               / count(*)
               AS var
    FROM totals WHERE checks > 0 GROUP BY 1, 2),
delta AS (
    SELECT e.experiment_id, c.ratio AS value_control, p.ratio AS value_pilot,
           CASE WHEN c.var + p.var > 0 THEN (p.ratio - c.ratio) / sqrt(c.var + p.var) END AS z
    FROM (SELECT DISTINCT experiment_id FROM members) e
    LEFT JOIN ratios c ON c.experiment_id = e.experiment_id AND NOT c.pilot
    LEFT JOIN ratios p ON p.experiment_id = e.experiment_id AND p.pilot)
SELECT experiment_id, method, mean_control AS value_control, mean_pilot AS value_pilot, t_stat AS statistic,
       {student_p("t_stat", "dof")} AS p_value
FROM tests
UNION ALL SELECT experiment_id, 'delta', value_control, value_pilot, z, {_normal_p_value("z")} FROM delta
"""

LINEARIZED_METRIC = f"""
WITH {MEMBERS}
SELECT experiment_id, customer_id, spend, checks AS n_checks,
       sum(spend) OVER whole / nullif(sum(checks) OVER whole, 0) AS kappa,
       spend - kappa * checks AS linearized
FROM totals WINDOW whole AS (PARTITION BY experiment_id)
"""

LINEARIZED_TEST = f"""
WITH {MEMBERS},
linear AS (
    SELECT experiment_id, pilot,
           sum(if(pilot, 0, spend)) OVER whole / nullif(sum(if(pilot, 0, checks)) OVER whole, 0) AS kappa,
           spend - kappa * checks AS later, pre_spend - kappa * pre_checks AS earlier
    FROM totals WINDOW whole AS (PARTITION BY experiment_id)),
metrics AS (
    SELECT experiment_id, pilot, kappa, unnest(['linearized', 'cuped']) AS metric,
           unnest([later, later - theta * earlier]) AS v
    FROM (SELECT *, {_cuped_theta("later", "earlier")} AS theta FROM linear)),
{t_test_ctes("metrics", "experiment_id, metric, kappa")}
SELECT experiment_id, metric, kappa, difference, t_stat, {student_p("t_stat", "dof")} AS p_value FROM tests
"""

MULTIPLE_TESTING = f"""
WITH {MEMBERS},
metrics AS (SELECT *, spend AS v FROM totals JOIN shoppers USING (customer_id) WHERE location_name IS NOT NULL),
{t_test_ctes("metrics", "experiment_id, location_name")},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY experiment_id) AS m,
           row_number() OVER (PARTITION BY experiment_id ORDER BY p) AS i
    FROM (SELECT experiment_id, location_name, {student_p("t_stat", "dof")} AS p FROM tests WHERE t_stat IS NOT NULL))
SELECT experiment_id, location_name, m AS n_tests, p AS p_value, least(m * p, 1) AS p_bonferroni,
       p < 0.05 AS reject_plain,
       p <= 0.05 / m AS reject_bonferroni,
       bool_and(p < 0.05 / (m - i + 1)) OVER (PARTITION BY experiment_id ORDER BY i) AS reject_holm,
       bool_and(p <= 0.05 * i / m) OVER (PARTITION BY experiment_id ORDER BY i) AS reject_bh_stepdown,
       bool_or(p <= 0.05 * i / m) OVER (PARTITION BY experiment_id ORDER BY i DESC) AS reject_bh
FROM ranked
"""

DECISION_ERROR_RATES = """
WITH families AS (
    SELECT partition_type, bool_or(found AND NOT effect) AS erred, bool_or(effect AND NOT found) AS missed,
           coalesce(avg((NOT effect)::int) FILTER (found), 0) AS false_share,
           coalesce(avg(found::int) FILTER (NOT effect), 0) AS one,
           coalesce(avg((NOT found)::int) FILTER (effect), 0) AS two
    FROM (SELECT *, coalesce(served_score > 1, false) AS found, label >= 2 AS effect FROM judged_docs)
    GROUP BY partition_type, query_id)
SELECT partition_type, count(*) AS n_families, avg(erred::int) AS fwer, avg(missed::int) AS any_miss_rate,
       avg(false_share) AS fdr, avg(one) AS type_one_share, avg(two) AS type_two_share
FROM families GROUP BY 1
"""

SEQUENTIAL_T_PATH = f"""
WITH {MEMBERS}, {_PAIRS},
path AS (
    SELECT experiment_id, look, 2 * look - 2 AS dof, (avg(of_pilot) OVER so_far - avg(of_control) OVER so_far)
               / nullif(sqrt((var_samp(of_pilot) OVER so_far + var_samp(of_control) OVER so_far) / look), 0) AS t_stat
    FROM pairs WINDOW so_far AS (PARTITION BY experiment_id ORDER BY look) QUALIFY look >= 2),
judged AS (
    SELECT experiment_id, look, t_stat, coalesce({student_p("t_stat", "dof", 200)} < 0.05, false) AS significant
    FROM path)
SELECT *, bool_or(significant) OVER (PARTITION BY experiment_id ORDER BY look) AS stopped FROM judged
"""

SPRT_DECISIONS = f"""
WITH {MEMBERS}, {_PAIRS},
path AS (
    SELECT experiment_id, look,
           sum(0.45 * (of_pilot - of_control - 0.225) / 162) OVER (PARTITION BY experiment_id ORDER BY look) AS total,
           CASE WHEN total < ln(0.2 / 0.95) THEN 0 WHEN total > ln(0.8 / 0.05) THEN 1 END AS verdict
    FROM pairs),
stops AS (
    SELECT * FROM path
    QUALIFY row_number() OVER (PARTITION BY experiment_id
        ORDER BY verdict IS NULL, if(verdict IS NULL, -look, look)) = 1)
SELECT experiment_id, coalesce(verdict, 0.5)::double AS decision, coalesce(look, 0) AS n_pairs,
       coalesce(total, 0) AS log_ratio
FROM (SELECT DISTINCT experiment_id FROM campaigns) LEFT JOIN stops USING (experiment_id)
"""
