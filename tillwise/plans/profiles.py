"""Data profiling: distributions, missing values, correlations and HTML page contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    posexplode_outer,
    size,
)

from tillwise.functions.text import string_features, word_count
from tillwise.operators import relational, summaries
from tillwise.operators.quantiles import histogram
from tillwise.pricing.flats import NUMERIC_FEATURES
from tillwise.sources.files import write_versioned_table
from tillwise.sources.pages import (
    NestedRecords,
    extract_html_records,
    extract_links,
    publish_page_records,
)
from tillwise.sources.storage import new_temp_path
from tillwise.sources.tables import load

OFFER_DAY = 102
# Maps each (dimension table, fact table) pair to the join key on each side.
JOINS = {
    ("shoppers", "receipts"): ("customer_id", "customer_id"),
    ("shoppers", "campaigns"): ("customer_id", "customer_id"),
    ("sku_weeks", "sku_transactions"): ("sku", "sku"),
    ("part", "lineitem"): ("p_partkey", "l_partkey"),
}


def daily_receipt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipts by day: receipt count, distinct customers, quantities, amounts and discounts."""
    stats = ["min", "mean", "max"]
    receipts = load(spark, data_dir, "receipts").withColumnsRenamed(
        {"purchase_amt": "amt", "purchase_sum": "sum"}
    )
    agg_spec = {
        "customer_id": ["distinct"],
        "amt": stats,
        "sum": stats,
        "discount": ["sum", "mean"],
    }
    renames = {
        "n_rows": "n_receipts",
        "customer_id_distinct": "n_customers",
        "discount_sum": "discount_total",
    }
    return summaries.group_summary(receipts, ["day_num"], agg_spec).withColumnsRenamed(
        renames
    )


def receipt_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of receipt amounts with 50 equal-width bins."""
    return histogram(
        load(spark, data_dir, "receipts"), "purchase_sum", 50
    ).withColumnRenamed("count", "n_receipts")


def flat_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the listings' numeric columns: null and distinct counts, moments, quartiles and mode."""
    return summaries.profile_columns(
        load(spark, data_dir, "flats"), [*NUMERIC_FEATURES, "price"]
    )


def flat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the listings' numeric columns."""
    return summaries.correlation_matrix(
        load(spark, data_dir, "flats"), [*NUMERIC_FEATURES, "price"]
    )


def label_score_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b between relevance labels and served scores, across all queries in each dataset split."""
    docs = load(spark, data_dir, "judged_docs")
    return summaries.kendall_tau(
        docs, "label", "served_score", ["partition_type"]
    ).withColumnRenamed("n_rows", "n_docs")


def title_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of titles and mean description length, by title type."""
    titles = load(spark, data_dir, "titles")
    text_lengths = titles.select(
        "title_type",
        "genre",
        length("description").alias("chars"),
        word_count("description").alias("words"),
    )
    genres = text_lengths.withColumn(
        "genre_name", explode(array_distinct("genre"))
    ).dropna(subset="genre_name")
    profile = genres.groupBy("title_type", "genre_name").agg(
        count("*").alias("n_titles"),
        count("chars").alias("n_described"),
        avg("chars").alias("mean_chars"),
        avg("words").alias("mean_words"),
    )
    share = (col("n_titles") / col("count")).alias("share")
    with_totals = profile.join(titles.groupBy("title_type").count(), "title_type")
    return with_totals.select(
        "title_type",
        "genre_name",
        "n_titles",
        share,
        "n_described",
        "mean_chars",
        "mean_words",
    )


def returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's customers who purchased there both before and on or after the discount offer's start day."""
    receipts = load(spark, data_dir, "receipts")
    since_offer = col("day_num") >= OFFER_DAY
    pre_offer = receipts.filter(~since_offer)
    post_offer = receipts.filter(since_offer)
    returning_customers = relational.key_overlap(
        pre_offer, post_offer, ["store_id", "customer_id"]
    )
    return returning_customers.groupBy("store_id").agg(count("*").alias("n_returning"))


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched join keys for each dimension and fact table pair, to show what a join would drop."""

    def count_overlap(left: str, right: str) -> DataFrame:
        tables = (load(spark, data_dir, name) for name in (left, right))
        counts = relational.overlap_counts(*tables, *JOINS[left, right])
        return counts.select(
            lit(left).alias("left_table"), lit(right).alias("right_table"), "*"
        )

    return relational.union_all([count_overlap(*table_pair) for table_pair in JOINS])


def title_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate titles by first character: title count, count starting with "The ", and mean name length."""
    titles = load(spark, data_dir, "titles").withColumns(
        string_features("title_name", starts_with="The ")
    )
    return titles.groupBy(col("title_name_code").alias("initial")).agg(
        count("*").alias("n_titles"),
        count_if("title_name_matches").alias("n_with_article"),
        avg("title_name_chars").alias("mean_chars"),
    )


def page_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored page's declared language and the labels and targets of its navigation links."""
    menu_selectors = {"menu_labels": "nav a", "menu_targets": "nav a@href"}
    records = extract_html_records(
        load(spark, data_dir, "pages"), {"declared_lang": "html@lang"}, menu_selectors
    )
    return records.select("page_id", "declared_lang", *menu_selectors)


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link graph of the stored pages: all internal links as absolute URLs, in document order."""
    return extract_links(
        extract_html_records(load(spark, data_dir, "pages"), fields={}, link_limit=None)
    )


def page_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract each stored page's title, heading and first internal links, and write them to `output` as JSON Lines."""
    return publish_page_records(
        load(spark, data_dir, "pages"), output or new_temp_path(spark, "pages")
    )


def page_nested_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per item in each page's first menu, with the page's language, charset, ad and article fields.

    A page with no items yields one row with `item_no` 0. Also writes one JSON line per page to `output`, with the
    items nested.
    """
    fields = {
        "lang": "html:first@lang",
        "charset": "meta@charset",
        "ad_text": "div.ad",
        "article_heading": "article h1",
    }
    list_fields = {
        "article_links": "article a",
        "items": NestedRecords("nav:first li", {"label": "a", "href": "a:first@href"}),
    }
    records = extract_html_records(load(spark, data_dir, "pages"), fields, list_fields)
    records = records.select(
        "page_id", *fields, size("article_links").alias("article_links"), "items"
    )
    written = write_versioned_table(
        records, f"{output or new_temp_path(spark, 'nested-pages')}/pages", "json"
    )
    items = written.select("*", posexplode_outer("items").alias("place", "item"))
    item_no = coalesce(col("place") + 1, lit(0)).alias("item_no")
    return items.select(
        "page_id", item_no, "item.label", "item.href", *fields, "article_links"
    )
