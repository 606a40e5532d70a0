"""Test every built-in analysis on a dirty copy of the tables, against its reference SQL or expected invariants."""

import pytest

from tests.support import (
    assert_result_matches,
    assert_same_rows,
    all_rows_satisfy,
    value,
)
from tillwise.cli import ANALYSES
from tillwise.plans import (
    experiments_sql,
    pricing_sql,
    profiles_sql,
    ranking_sql,
    recommend_sql,
    search_sql,
    uplift_sql,
)
from tillwise.plans.experiments_sql import md5_modulo
from tillwise.plans.recommend_sql import FRIEND_GRAPH, RECOMMENDATION_METRICS

analysis = pytest.mark.analysis
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        experiments_sql,
        pricing_sql,
        profiles_sql,
        ranking_sql,
        recommend_sql,
        search_sql,
        uplift_sql,
    )
    for name in ANALYSES
    if hasattr(module, name.upper())
}
SPEND_TESTS_SQL = f"(FROM ({experiments_sql.EXPERIMENT_REPORT}) WHERE metric = 'spend' AND least(n_control, n_pilot) >= 100)"


def parametrize_analyses(*names: str):
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=analysis(name)) for name in names]
    )


def mean_ndcg(db, source: str, score_col: str) -> float:
    return value(
        db,
        f"""SELECT avg(coalesce(found / nullif(ideal, 0), 0)) FROM (
                SELECT sum((2 ** label - 1) / log2(r + 1)) FILTER (r <= 10) AS found,
                       sum((2 ** label - 1) / log2(best + 1)) FILTER (best <= 10) AS ideal
                FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY {score_col} DESC, doc_id) AS r,
                             row_number() OVER (PARTITION BY query_id ORDER BY label DESC) AS best FROM {source})
                GROUP BY query_id)""",
    )


@parametrize_analyses("lambdamart_ranker", "listnet_ranker")
def test_learned_rankers_beat_served_ranking_on_test_queries(db, name):
    served_ndcg = mean_ndcg(
        db, "judged_docs WHERE partition_type = 'test'", "served_score"
    )
    assert mean_ndcg(db, "result", "score") > served_ndcg + 0.08
    assert all_rows_satisfy(
        db,
        "score IS NOT NULL",
        "judged_docs LEFT JOIN result USING (doc_id) WHERE partition_type = 'test'",
    )


def validate_and_score_recommendations(db, source: str) -> float:
    """Validate the recommendations and return their held-out NDCG@20.

    Each user's list must be sorted by score and contain 20 artists from the training set,
    none of which appear in that user's training history.
    """
    db.execute(
        f"""CREATE OR REPLACE VIEW lists AS FROM {source};
            CREATE OR REPLACE VIEW marked AS
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listen_id DESC) <= 3 AS held_out FROM listens"""
    )
    assert (
        value(
            db,
            "SELECT count(*) FROM lists JOIN marked USING (user_id, artist_id) WHERE NOT held_out",
        )
        == 0
    )
    assert all_rows_satisfy(
        db, "artist_id IN (SELECT artist_id FROM marked WHERE NOT held_out)", "lists"
    )
    assert all_rows_satisfy(
        db,
        "n = 20",
        "(SELECT count(DISTINCT artist_id) AS n FROM lists GROUP BY user_id)",
    )
    score_diffs_sql = "SELECT score - lag(score) OVER (PARTITION BY user_id ORDER BY rank) AS rise FROM lists"
    assert value(db, f"SELECT max(rise) FROM ({score_diffs_sql})") <= 0
    return value(
        db,
        """SELECT avg(gain / [1, 1 + 1 / log2(3), 1.5 + 1 / log2(3)][n]) FROM (
               SELECT count(*) AS n, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
               FROM (SELECT DISTINCT user_id, artist_id FROM marked WHERE held_out)
               LEFT JOIN lists USING (user_id, artist_id) GROUP BY user_id)""",
    )


def popularity_ndcg(db) -> float:
    return value(db, f"SELECT avg(ndcg_20) FROM ({RECOMMENDATION_METRICS})")


@parametrize_analyses(
    "graph_convolution_recommender",
    "implicit_factor_recommender",
    "sequence_embedding_recommender",
)
def test_artist_recommenders_beat_popularity_baseline(db, name):
    assert validate_and_score_recommendations(db, "result") > popularity_ndcg(db)


@analysis("artist_recommender_job")
def test_tuned_svd_beats_popularity_baseline_and_is_refitted_on_all_listens(db):
    assert validate_and_score_recommendations(
        db, "result WHERE phase = 'validation'"
    ) > popularity_ndcg(db)
    assert all_rows_satisfy(db, "n_components IN (16, 32, 64, 128)")
    assert (
        value(
            db,
            "SELECT count(*) FROM result JOIN listens USING (user_id, artist_id) WHERE phase = 'final'",
        )
        == 0
    )
    assert all_rows_satisfy(
        db, "user_id IN (SELECT user_id FROM result WHERE phase = 'final')", "listens"
    )


@analysis("ranking_factor_recommender")
def test_every_ranking_loss_beats_popularity_baseline(db):
    for loss in ("logistic", "bpr", "warp"):
        assert validate_and_score_recommendations(
            db, f"result WHERE loss = '{loss}'"
        ) > popularity_ndcg(db)


@analysis("explicit_factor_model")
def test_explicit_factor_recommendations_are_valid_and_score_near_fitted_rating(db):
    assert validate_and_score_recommendations(db, "result") > 0
    assert value(db, "SELECT median(abs(score - 5)) FROM result") < 0.25


@analysis("friend_recommender_job")
def test_random_walk_embeddings_recall_held_out_friends(db):
    edge_bucket = md5_modulo(
        "least(l.uid, friend_uid) || ':' || greatest(l.uid, friend_uid)", 10
    )
    recall_sql = f"""WITH {FRIEND_GRAPH} SELECT count(rank) / least(20, count(*)) AS recall FROM links l
        LEFT JOIN result r ON r.uid = l.uid AND suggested_uid = friend_uid AND phase = 'validation'
        WHERE {edge_bucket} = 0 GROUP BY l.uid"""
    assert value(db, f"SELECT avg(recall) FROM ({recall_sql})") > 0.2
    existing_friends_sql = (
        f"WITH {FRIEND_GRAPH} FROM result JOIN links USING (uid) WHERE phase = 'final'"
    )
    assert all_rows_satisfy(
        db, "suggested_uid NOT IN (uid, friend_uid)", f"({existing_friends_sql})"
    )


@parametrize_analyses(*REFERENCE_SQL)
def test_analysis_matches_reference_sql(db, name):
    assert_result_matches(db, REFERENCE_SQL[name])


@parametrize_analyses("bootstrap_difference", "stratified_bootstrap")
def test_bootstrap_ci_width_matches_normal_approximation(db, name):
    std_error = "abs((mean_pilot - mean_control) / welch_t)"
    joined_sql = f"result JOIN {SPEND_TESTS_SQL} USING (experiment_id)"
    assert all_rows_satisfy(
        db,
        f"(ci_high - ci_low) / (3.92 * {std_error}) BETWEEN 0.8 AND 1.2",
        f"{joined_sql} WHERE {std_error} < 200",
    )
    assert all_rows_satisfy(db, "difference BETWEEN ci_low AND ci_high")


@analysis("bootstrap_quantile_difference")
def test_spend_quantiles_match_exact_quantiles_of_buyers(db):
    expected_sql = """WITH buyers AS (
            SELECT experiment_id, target_group_flag = 1 AS pilot, sum(purchase_sum) AS spend
            FROM (SELECT DISTINCT * FROM campaigns) JOIN receipts USING (customer_id)
            WHERE day_num >= start_day AND day_num < start_day + n_offer_days AND purchase_sum IS NOT NULL
            GROUP BY experiment_id, pilot, customer_id)
        SELECT experiment_id, unnest(['median', 'p90']), count(*) FILTER (NOT pilot), count(*) FILTER (pilot),
               unnest(quantile_cont(spend, [0.5, 0.9]) FILTER (NOT pilot)),
               unnest(quantile_cont(spend, [0.5, 0.9]) FILTER (pilot))
        FROM buyers GROUP BY 1 HAVING min(pilot) <> max(pilot)"""
    actual_sql = "SELECT experiment_id, statistic, n_control, n_pilot, value_control, value_pilot FROM result"
    assert_same_rows(
        db.execute(actual_sql).fetchall(), db.execute(expected_sql).fetchall()
    )
    assert all_rows_satisfy(
        db,
        "difference = value_pilot - value_control AND significant = (ci_low > 0 OR ci_high < 0)",
    )


@analysis("propensity_x_learner")
def test_pooled_x_learner_recovers_treatment_rate_and_effect_per_experiment(db):
    experiment_stats_sql = """(SELECT count(*) AS n, avg(propensity - w) AS miss, avg(uplift) AS uplift,
        avg(y) FILTER (w = 1) - avg(y) FILTER (w = 0) AS effect FROM result GROUP BY experiment_id)"""
    assert all_rows_satisfy(
        db, "effect IS NOT NULL AND (n < 500 OR abs(miss) < 0.1)", experiment_stats_sql
    )
    assert value(db, f"SELECT corr(uplift, effect) FROM {experiment_stats_sql}") >= 0.6
    assert all_rows_satisfy(
        db,
        "abs(uplift - propensity * effect_control - (1 - propensity) * effect_treated) < 1e-6",
    )
    profits_sql = """SELECT experiment_id, c.customer_id,
            sum(28 * coalesce(purchase_amt, 0) - coalesce(discount, 0)) - target_group_flag
        FROM (SELECT DISTINCT * FROM campaigns SEMI JOIN shoppers USING (customer_id)
              QUALIFY var_pop(target_group_flag) OVER (PARTITION BY experiment_id) > 0) c
        LEFT JOIN receipts r
            ON r.customer_id = c.customer_id AND day_num >= start_day AND day_num < start_day + n_offer_days
        GROUP BY experiment_id, c.customer_id, target_group_flag"""
    actual = db.execute("SELECT experiment_id, customer_id, y FROM result").fetchall()
    assert_same_rows(actual, db.execute(profits_sql).fetchall())


@analysis("bootstrap_intervals")
def test_reflected_intervals_mirror_percentile_intervals(db):
    assert all_rows_satisfy(
        db,
        "estimate BETWEEN pct_low AND pct_high AND abs(reflected_low + pct_high - 2 * estimate) < 1e-9",
    )


@analysis("ratio_bootstrap_test")
def test_ratio_bootstrap_matches_delta_method(db):
    delta_sql = f"result JOIN ({experiments_sql.RATIO_METRIC_TESTS}) USING (experiment_id) WHERE method = 'delta'"
    assert all_rows_satisfy(
        db, "abs(difference - value_pilot + value_control) < 1e-6", delta_sql
    )
    assert value(
        db, f"SELECT median(z_stat / statistic) FROM {delta_sql}"
    ) == pytest.approx(1, abs=0.1)


@analysis("resampled_error_rates")
def test_strong_effect_is_detected_in_nearly_every_resample(db):
    strong_effects_sql = (
        f"result JOIN {SPEND_TESTS_SQL} USING (experiment_id) WHERE welch_t > 5"
    )
    assert all_rows_satisfy(
        db,
        "if(error_kind = 'type_one', error_rate > 0.98, error_rate < 0.02)",
        strong_effects_sql,
    )


@analysis("aa_calibration")
def test_aa_splits_give_uniform_p_values(db):
    assert all_rows_satisfy(
        db, "abs(p_value - p_ecdf) < 0.08 AND n_a + n_b = n_shoppers"
    )
    assert all_rows_satisfy(
        db, "abs(n_a * mean_a + n_b * mean_b - n_shoppers * mean_spend) < 1e-4"
    )


@analysis("significant_metric_count")
def test_at_most_three_metrics_are_significant_by_chance(db):
    assert all_rows_satisfy(
        db, "chance_count <= 3 AND exceeds_chance = (observed_count > chance_count)"
    )
    assert value(
        db, "SELECT exceeds_chance FROM result WHERE experiment_id = 'offer_102'"
    )


@analysis("sampling_design_variance")
def test_empirical_sampling_variance_matches_theory(db):
    assert all_rows_satisfy(
        db, "abs(estimate_mean - population_mean) < 0.2 * sqrt(expected_variance)"
    )
    assert all_rows_satisfy(db, "abs(estimate_variance / expected_variance - 1) < 0.25")


@analysis("stratified_groups")
def test_both_arms_fill_every_stratum_quota(db):
    strata_sql = """(SELECT quota, count(*) AS n, count_if(arm = 'pilot') AS pilots, count(arm) AS chosen,
        (SELECT count(*) FROM shoppers) AS everyone FROM result GROUP BY gender, location_name, quota)"""
    assert all_rows_satisfy(
        db, "coalesce(pilots, 0) = quota AND chosen = 2 * quota", strata_sql
    )
    assert all_rows_satisfy(
        db, "quota = round_even(n * (everyone // 10) / everyone, 0)", strata_sql
    )


@analysis("stratified_split_folds")
def test_splits_and_folds_are_proportional_per_stratum(db):
    strata_sql = """(SELECT stratum_size, count(*) AS n, count(*) FILTER (sample = 'test' AND fold IS NULL) AS tested,
        count_if(fold = 1) - count_if(fold = 3) AS spread FROM result GROUP BY experiment_id, target_group_flag, 1)"""
    assert all_rows_satisfy(
        db, "stratum_size = n AND tested = 3 * n // 10 AND spread IN (0, 1)", strata_sql
    )


@analysis("cuped_predicted_test")
def test_predicted_covariate_reduces_variance(db):
    long_experiments_sql = "result SEMI JOIN (FROM campaigns WHERE n_offer_days >= 28) USING (experiment_id) GROUP BY experiment_id"
    stats_sql = f"(SELECT corr(covariate, spend) AS r, var_pop(spend_cuped) / var_pop(spend) AS kept FROM {long_experiments_sql})"
    assert all_rows_satisfy(db, "r > 0.25 AND kept < 0.95", stats_sql)


@analysis("price_trend_turns")
def test_every_priced_sku_has_trend_with_any_changepoint_inside_date_range(db):
    date_ranges_sql = """(SELECT sku, min(dates) AS first, max(dates) AS last
        FROM sku_transactions WHERE price IS NOT NULL GROUP BY 1)"""
    is_valid_fit = "isfinite(first_slope + last_slope) AND coalesce(bend_date > first AND bend_date < last, true)"
    assert all_rows_satisfy(
        db, is_valid_fit, f"{date_ranges_sql} LEFT JOIN result USING (sku)"
    )


@analysis("proxy_metric_test")
def test_proxy_metric_is_zero_without_receipts_and_correlates_with_spend(db):
    assert all_rows_satisfy(db, "(predicted_spend = 0) = (week_receipts = 0)")
    assert value(db, "SELECT corr(predicted_spend, week_spend) FROM result") > 0.8


@analysis("distribution_overlap")
def test_arms_from_same_population_have_high_overlap(db):
    assert all_rows_satisfy(db, "overlap BETWEEN 0.5 AND 1")


@analysis("treatment_effect")
def test_ate_matches_difference_in_means_and_lies_within_ci(db):
    expected = value(
        db,
        f"WITH {uplift_sql.OUTCOMES} SELECT avg(y) FILTER (w = 1) - avg(y) FILTER (w = 0) FROM outcomes",
    )
    assert value(
        db, "SELECT ate FROM result WHERE outcome = 'profit'"
    ) == pytest.approx(expected)
    assert all_rows_satisfy(
        db,
        "ate BETWEEN ate_low AND ate_high AND ratio BETWEEN ratio_low AND ratio_high",
    )


@analysis("uplift_tree")
def test_uplift_tree_finds_higher_ate_for_younger_customers(db):
    root, younger, older = db.execute(
        "SELECT n_items, ate, split_feature FROM result ORDER BY node_id"
    ).fetchall()[:3]
    assert (
        root[2] == "age"
        and younger[1] > root[1] > older[1]
        and younger[0] + older[0] == root[0]
    )


@analysis("uplift_meta_learners")
def test_meta_learners_identify_high_uplift_customers_in_test_set(db):
    ranked_sql = """SELECT *, percent_rank() OVER (PARTITION BY learner ORDER BY uplift DESC) < 0.3 AS top
        FROM result WHERE sample = 'test'"""
    effects_sql = f"""(SELECT avg(y) FILTER (w = 1 AND top) - avg(y) FILTER (w = 0 AND top) AS targeted,
        avg(y) FILTER (w = 1) - avg(y) FILTER (w = 0) AS overall FROM ({ranked_sql}) GROUP BY learner)"""
    assert all_rows_satisfy(db, "targeted > 1.5 * overall", effects_sql)


@analysis("uplift_cutoff_bootstrap")
def test_bootstrap_mean_uplift_matches_uplift_curve(db):
    joined_sql = f"result JOIN ({uplift_sql.UPLIFT_CURVE}) USING (cutoff_pct) WHERE cutoff_pct >= 20"
    assert all_rows_satisfy(
        db, "abs(uplift_mean - uplift_per_arm) < uplift_std", joined_sql
    )


@analysis("bandit_next_action")
def test_greedy_and_ucb_actions_match_logged_rewards(db):
    expected_sql = f"""(WITH {pricing_sql.PULLS}, arms AS (
        SELECT sku, action_id, count(bought) AS n, avg(bought) AS mean, sum(count(bought)) OVER (PARTITION BY sku) AS t
        FROM (SELECT DISTINCT sku, unnest([1, 2, 3]) AS action_id FROM sku_transactions)
        LEFT JOIN pulls USING (sku, action_id) GROUP BY 1, 2)
        SELECT sku, t, first(action_id ORDER BY mean DESC NULLS FIRST, action_id) AS greedy,
               first(action_id ORDER BY mean + sqrt(2 * ln(nullif(t, 0)) / n) DESC NULLS FIRST, action_id) AS ucb
        FROM arms GROUP BY 1, 2)"""
    assert all_rows_satisfy(
        db,
        "pulls = t AND greedy_action = greedy AND ucb_action = ucb",
        f"{expected_sql} LEFT JOIN result USING (sku)",
    )


@analysis("flat_model_sweep")
def test_reloaded_forests_predict_flat_prices_on_test_set(db):
    trials_sql = """(SELECT test_mse, avg((predicted_price - price) ** 2) AS mse,
            median(abs(predicted_price / price - 1)) AS miss
        FROM result WHERE sample = 'test' GROUP BY n_trees, test_mse)"""
    assert all_rows_satisfy(
        db, "miss < 0.22 AND abs(test_mse / mse - 1) < 1e-9", trials_sql
    )


@analysis("page_records")
def test_page_records_extract_heading_and_links(db):
    joined_sql = "pages LEFT JOIN result USING (page_id)"
    assert all_rows_satisfy(
        db, "(heading IS NOT NULL) = coalesce(html LIKE '%<h1>%', false)", joined_sql
    )
    assert all_rows_satisfy(
        db, "len(link_urls) = len(link_texts) AND len(link_urls) <= 15", joined_sql
    )


@analysis("median_bootstrap")
def test_median_bootstrap_ci_contains_observed_difference(db):
    assert all_rows_satisfy(
        db,
        "difference BETWEEN ci_low AND ci_high AND significant = (0 NOT BETWEEN ci_low AND ci_high)",
    )


@analysis("propensity_weighted_uplift")
def test_mean_propensity_matches_treatment_rate(db):
    assert all_rows_satisfy(db, "uplift IS NOT NULL AND propensity BETWEEN 0 AND 1")
    assert value(db, "SELECT abs(avg(propensity - w)) FROM result") < 0.02


@analysis("page_navigation")
def test_menu_targets_match_links_in_nav_element(db):
    nav_hrefs = """regexp_extract_all(regexp_extract(coalesce(html, ''), '<nav>.*?</nav>'), 'href="(.*?)"', 1)"""
    assert all_rows_satisfy(
        db, f"len(menu_targets) = len({nav_hrefs})", "pages NATURAL FULL JOIN result"
    )


@analysis("page_links")
def test_link_graph_contains_every_internal_link(db):
    expected = value(
        db, """SELECT sum(len(regexp_extract_all(html, '<a href="/[^/]'))) FROM pages"""
    )
    assert value(db, "SELECT count(*) FROM result") == expected


@analysis("embedding_probe")
def test_embedding_probe_beats_majority_class_baseline(db):
    agg_exprs = (
        "avg((predicted_type = title_type)::int), avg((title_type = 'Movie')::int)"
    )
    accuracy, movie_share = value(
        db, f"SELECT {agg_exprs} FROM result WHERE sample = 'test'"
    )
    assert all_rows_satisfy(
        db, f"abs(test_accuracy - {accuracy}) < 1e-9"
    ) and accuracy > max(movie_share, 1 - movie_share)


@analysis("title_baselines")
def test_top_rated_baseline_excludes_query_title(db):
    expected_sql = """(SELECT a.title_id, list(b.title_id ORDER BY coalesce(b.rating_value, -1) DESC, b.title_id) AS best
        FROM titles a JOIN titles b ON a.title_id <> b.title_id GROUP BY 1)"""
    assert all_rows_satisfy(
        db,
        "top_rated_id = best[rank]",
        f"{expected_sql} LEFT JOIN result USING (title_id)",
    )
    assert (
        value(
            db,
            "SELECT count(DISTINCT random_id) / count(DISTINCT title_id) FROM result",
        )
        > 0.97
    )


@analysis("similar_titles_job")
def test_similar_titles_hit_rate_against_relevance_labels(db):
    hits_sql = """SELECT bool_or(list_contains(relevant_titles, similar_id))::int AS hit FROM result
        JOIN titles USING (title_id)
        WHERE relevant_titles IS NOT NULL GROUP BY title_id"""
    assert all_rows_satisfy(
        db,
        f"abs(hit_rate - (SELECT avg(hit) FROM ({hits_sql}))) < 1e-9 AND hit_rate > 0.3 AND similar_id <> title_id",
    )


@analysis("neighbourhood_rating_model")
def test_predicted_ratings_correlate_with_actuals_on_test_edges(db):
    assert (
        value(
            db,
            "SELECT corr(predicted_rating, rating) FROM result WHERE sample = 'test'",
        )
        > 0.2
    )
    assert all_rows_satisfy(db, "predicted_rating BETWEEN 0 AND 5")


@analysis("negative_samples")
def test_negative_samples_exclude_played_artists(db):
    assert (
        value(
            db,
            "SELECT count(*) FROM result r JOIN listens l USING (user_id) WHERE l.artist_id = negative_id",
        )
        == 0
    )
    assert value(db, "SELECT count(*) FROM result") == 10 * value(
        db, "SELECT count(DISTINCT (user_id, artist_id)) FROM listens"
    )


@analysis("degree_weighted_friends")
def test_degree_weighted_suggestions_are_twenty_distinct_non_friends(db):
    assert all_rows_satisfy(
        db,
        "suggested_uid NOT IN (uid, friend_uid)",
        f"(WITH {FRIEND_GRAPH} FROM result JOIN links USING (uid))",
    )
    assert all_rows_satisfy(
        db,
        "n = 20",
        "(SELECT count(DISTINCT suggested_uid) AS n FROM result GROUP BY uid)",
    )


@analysis("sample_friend_graph")
def test_samples_half_of_users_and_holds_out_a_tenth_of_their_edges(db):
    user_stats_sql = """(SELECT degree, count(*) AS n, count_if(edge_role = 'test') AS tested,
        bool_and(edge_role <> 'unsampled') AS sampled FROM result GROUP BY uid, degree)"""
    assert all_rows_satisfy(
        db,
        "degree = n AND tested = if(sampled AND n > 1, greatest(1, n // 10), 0)",
        user_stats_sql,
    )
    assert value(db, f"SELECT count_if(sampled) = count(*) // 2 FROM {user_stats_sql}")


@analysis("random_walks")
def test_random_walks_follow_graph_edges(db):
    steps_sql = "SELECT walk[i] AS uid, walk[i + 1] AS friend_uid FROM result, range(1, 11) AS steps(i)"
    assert (
        value(
            db,
            f"WITH {FRIEND_GRAPH} SELECT count(*) FROM ({steps_sql}) ANTI JOIN links USING (uid, friend_uid)",
        )
        == 0
    )
    assert all_rows_satisfy(db, "len(walk) = 11 AND walk[1] = start_uid")
