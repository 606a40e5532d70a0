"""Schemas for the retail data model and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shoppers": "customer_id bigint, age int, gender int, location_name string",
    "campaigns": "customer_id bigint, experiment_id string, start_day int, n_offer_days int, target_group_flag int",
    "receipts": (
        "receipt_id bigint, customer_id bigint, store_id bigint, transaction_datetime timestamp_ntz, day_num int, "
        "purchase_amt double, purchase_sum double, discount double"
    ),
    "sku_transactions": (
        "tr_id bigint, dates date, sku bigint, user_id bigint, price double, action_id int, bought int"
    ),
    "sku_weeks": (
        "sku bigint, year_num int, week_num int, discount double, "
        "ret_net_1_price double, ret_net_2_price double, ret_net_3_price double"
    ),
    "flats": (
        "flat_id bigint, sold_on date, sub_area string, full_sq double, life_sq double, floor_num int, "
        "num_room int, build_year int, apartment_condition int, price double"
    ),
    "titles": (
        "title_id string, title_type string, title_name string, description string, rating_count bigint, "
        "rating_value double, genre array<string>, keywords array<string>, stars array<string>, "
        "directors array<string>, creators array<string>, relevant_titles array<string>"
    ),
    "listens": "listen_id bigint, user_id string, artist_id string",
    "friendships": "uid bigint, friend_uid bigint",
    "question_pairs": (
        "pair_id bigint, id_left bigint, id_right bigint, text_left string, text_right string, label int, "
        "partition_type string"
    ),
    "word_vectors": "token string, vec array<double>",
    "judged_docs": (
        "doc_id bigint, query_id bigint, label int, features array<double>, served_score double, "
        "partition_type string"
    ),
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, uri: str, schema: str | None = None) -> DataFrame:
    """Read Parquet from any Hadoop URI. An explicit schema avoids a schema inference job."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(uri)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name))
