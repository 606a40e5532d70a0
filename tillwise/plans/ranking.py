"""Evaluation of the production search ranking, and learning-to-rank models trained on its relevance labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.models.saving import batch_score, save_model
from tillwise.ranking import metrics, pairwise
from tillwise.ranking.lambdamart import fit_lambdamart
from tillwise.ranking.listnet import fit_listnet
from tillwise.ranking.scaling import scale_within_group
from tillwise.sources.files import publish_metrics
from tillwise.sources.storage import checkpoint, new_temp_path
from tillwise.sources.tables import load

FEATURES = 16


def _load_served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "judged_docs").selectExpr(
        "query_id", "doc_id", "label", "served_score AS score"
    )


def _scaled_train_and_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    scaled = checkpoint(
        scale_within_group(
            load(spark, data_dir, "judged_docs"), ["query_id"], "features", FEATURES
        )
    )
    return [
        scaled.filter(col("partition_type") == split) for split in ("train", "test")
    ]


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DCG, NDCG, reciprocal rank, precision, average precision and pFound for each query's served ranking."""
    ranked_docs = metrics.ranked_lists(
        _load_served_scores(spark, data_dir), top_label=4
    )
    return ranked_docs.groupBy("query_id").agg(
        F.max("rank").alias("n_docs"),
        metrics.dcg(10).alias("dcg_10"),
        metrics.ndcg(10).alias("ndcg_10"),
        metrics.ndcg(scheme="linear").alias("ndcg_linear"),
        metrics.reciprocal_rank().alias("reciprocal_rank"),
        metrics.precision_at_k(10).alias("precision_10"),
        metrics.average_precision().alias("average_precision"),
        metrics.p_found().alias("p_found"),
    )


def ranking_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's misordered pair count and pairwise and listwise losses, excluding unscored documents."""
    docs = _load_served_scores(spark, data_dir).dropna(subset="score")
    return pairwise.swapped_pairs(docs).join(metrics.listwise_loss(docs), "query_id")


def scale_within_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the ranking features within each query."""
    docs = load(spark, data_dir, "judged_docs")
    return scale_within_group(
        docs, ["query_id"], "features", FEATURES, "scaled"
    ).select("doc_id", "query_id", "scaled")


def lambda_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pairwise NDCG gradient at the served scores, treating null scores as 0."""
    gradients = pairwise.lambda_gradients(
        _load_served_scores(spark, data_dir).fillna({"score": 0.0})
    )
    return gradients.select("doc_id", "query_id", col("rank").cast("int"), "gradient")


def listnet_ranker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a ListNet model and score the test documents. The model and per-epoch NDCG@10 are saved to `output`."""
    output = output or new_temp_path(spark, "listnet")
    train, test = _scaled_train_and_test(spark, data_dir)
    model, history = fit_listnet(train, test, FEATURES)
    publish_metrics(
        spark,
        [
            {"pass": epoch, "test_ndcg_10": ndcg}
            for epoch, ndcg in enumerate(history, 1)
        ],
        f"{output}/quality",
    )
    save_model(spark, model, f"{output}/model")
    return test.select(
        "doc_id", "query_id", "label", model.network.score("features").alias("score")
    )


def lambdamart_ranker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a LambdaMART model and score the test documents.

    The model and the NDCG@10 after each tree are saved to `output`, and the saved model is reloaded for scoring.
    """
    output = output or new_temp_path(spark, "lambdamart")
    model, history = fit_lambdamart(*_scaled_train_and_test(spark, data_dir), FEATURES)
    publish_metrics(
        spark,
        [
            {"tree": tree_num, "test_ndcg_10": ndcg}
            for tree_num, ndcg in enumerate(history, 1)
        ],
        f"{output}/quality",
    )
    save_model(spark, model, f"{output}/model")
    scored = batch_score(
        load(spark, data_dir, "judged_docs").filter(col("partition_type") == "test"),
        f"{output}/model",
    )
    return scored.select(
        "doc_id",
        "query_id",
        "label",
        "score",
        lit(len(model.trees.leaf)).alias("n_trees"),
    )
