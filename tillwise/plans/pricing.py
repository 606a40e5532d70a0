"""Price analytics on SKU transactions and the product catalog, and exploratory analysis of flat listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide, when

from tillwise.functions.columns import nan_to_null
from tillwise.operators.ordered import forward_fill
from tillwise.operators.relational import join_group_values
from tillwise.pricing import analytics, bandits, bending, features, flats, forecast
from tillwise.sources.files import write_versioned_table
from tillwise.sources.storage import new_temp_path
from tillwise.sources.tables import load


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sku_transactions")


def price_feature_table(
    spark: SparkSession, data_dir: str, exclude_current_day: bool = False
) -> DataFrame:
    """Build the price models' training table, with lag, user price, calendar and competitor features per transaction."""
    sku_weeks = load(spark, data_dir, "sku_weeks")
    return features.price_feature_table(
        _load_transactions(spark, data_dir), sku_weeks, exclude_current_day
    )


def undiscounted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily range of paid and pre-discount prices for each SKU."""
    return analytics.undiscounted_prices(
        _load_transactions(spark, data_dir), load(spark, data_dir, "sku_weeks")
    )


def catalog_price_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each product's unit price range with the vendor and brand counts of its product group.

    The product and group summaries are also written to `output` as two CSV tables.
    """
    output = output or new_temp_path(spark, "catalog")
    catalog = load(spark, data_dir, "part").selectExpr(
        "p_partkey", "p_type AS product_group", "p_brand AS brand"
    )
    unit_price = when(
        col("l_quantity") > 0, nan_to_null(try_divide("l_extendedprice", "l_quantity"))
    )
    offers = load(spark, data_dir, "lineitem").select(
        col("l_partkey").alias("p_partkey"),
        col("l_suppkey").alias("vendor"),
        unit_price.alias("price"),
    )
    summary = analytics.catalog_price_summary(catalog, offers, "p_partkey")
    prices = write_versioned_table(summary.prices, f"{output}/prices", "csv")
    groups = write_versioned_table(summary.groups, f"{output}/groups", "csv")
    return join_group_values(prices, groups, ["product_group"])


def catalog_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category code and three-letter parent code, with a separate count for the Brand#1 family."""
    return analytics.code_groups(
        load(spark, data_dir, "part"), "p_name", "p_brand", family="Brand#1"
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by purchase count and count the distinct SKUs each one bought."""
    return analytics.buyer_segments(_load_transactions(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's mean price by month, week, weekday, year-month and year-week."""
    return analytics.seasonal_profile(
        _load_transactions(spark, data_dir), ["sku"], "dates", "price"
    )


def price_trend_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's initial and final yearly price trend, and the date and size of its largest changepoint."""
    prices = forecast.daily_undiscounted_prices(
        _load_transactions(spark, data_dir), load(spark, data_dir, "sku_weeks")
    )
    without_holidays = prices.withColumn("holiday", lit(None).cast("string"))
    models = bending.fit_changepoint_trends(
        without_holidays, ["sku"], "dates", "actual_price"
    )
    return bending.summarize_changepoints(models, ["sku"])


def price_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null transaction prices with the SKU's last known price."""
    transactions = (
        _load_transactions(spark, data_dir)
        .select("tr_id", "sku", "dates", "price")
        .distinct()
    )
    filled = forward_fill(
        transactions, ["sku"], ["dates", "tr_id"], "price", "filled_price"
    )
    return filled.withColumn(
        "was_filled", col("price").isNull() & col("filled_price").isNotNull()
    ).drop("price")


def price_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize null prices and gaps between transaction dates for each SKU."""
    return analytics.price_series_gaps(_load_transactions(spark, data_dir))


def bandit_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each SKU's next pricing rule under the greedy, UCB1, epsilon-greedy and Thompson sampling policies."""
    return bandits.next_actions(
        _load_transactions(spark, data_dir)
        .select("tr_id", "sku", "action_id", "bought")
        .distinct(),
        "sku",
    )


def cumulative_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's cumulative regret at every pull, as purchases lost relative to its best pricing rule."""
    pulls = (
        _load_transactions(spark, data_dir)
        .select("tr_id", "sku", "dates", "action_id", "bought")
        .distinct()
    )
    return bandits.cumulative_regret(pulls, "sku", ["dates", "tr_id"]).drop(
        "dates", "bought"
    )


def flat_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings with an invalid total area, correct and impute living area, and cap build year and price."""
    cleaned = flats.clean_flats(load(spark, data_dir, "flats"))
    return cleaned.select(
        "flat_id", "full_sq", "life_sq", "life_sq_imputed", "build_year", "price"
    )


def flat_cleaning_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the price model's predictions and holdout error with each cleaning rule applied in isolation."""
    output = output or new_temp_path(spark, "cleaning-trials")
    return flats.compare_cleaning_rules(
        load(spark, data_dir, "flats"), flats.CLEANING_TRIALS, output
    )


def top_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive flats, the five largest, and the most expensive in each month."""
    return flats.top_flats(load(spark, data_dir, "flats"))


def flat_model_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return price predictions and test errors for forests of 10 and 20 trees, saving models and trials to `output`."""
    return flats.sweep_forest_sizes(
        load(spark, data_dir, "flats"), output or new_temp_path(spark, "flat-sweep")
    )
