"""Title, artist and friend recommenders. Artist models are evaluated on each user's last three listens."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    get_json_object,
    greatest,
    lit,
    size,
)

from tillwise.models.cell_training import LOSSES
from tillwise.models.trees import rmse
from tillwise.operators.ordered import collect_sequences, build_id_index
from tillwise.operators.relational import union_tagged
from tillwise.operators.sampling import random_label
from tillwise.recommend import (
    baselines,
    content,
    contrastive,
    convolution,
    factorisation,
    jobs,
    social,
)
from tillwise.recommend.evaluation import list_metrics, mean_metrics, publish_lists
from tillwise.recommend.lightgcn import lightgcn
from tillwise.session import run_concurrently
from tillwise.sources.files import write_versioned_table, publish_metrics
from tillwise.sources.storage import checkpoint, new_temp_path
from tillwise.sources.tables import load, table_path

HELD_OUT = 3
PLAYED_RATING = 5.0


def _load_symmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(social.symmetrize_edges(load(spark, data_dir, "friendships")))


def _load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.as_interactions(load(spark, data_dir, "listens"))


def _evaluate_recommender(
    spark: SparkSession,
    data_dir: str,
    output: str,
    recommend: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Generate recommendations from the training listens and publish them with their held-out ranking metrics."""
    train_df, test_df = jobs.split_listens(load(spark, data_dir, "listens"), HELD_OUT)
    recs = checkpoint(recommend(train_df))
    publish_metrics(
        spark, [mean_metrics(list_metrics(recs, test_df))], f"{output}/quality"
    )
    recs = recs.withColumnRenamed("item_id", "artist_id")
    publish_lists(recs, f"{output}/lists", item="artist_id")
    return recs


def title_text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each title's description as a TF-IDF-weighted mean of word vectors."""
    titles = load(spark, data_dir, "titles")
    word_vectors = load(spark, data_dir, "word_vectors")
    return content.tfidf_text_embedding(titles, "title_id", "description", word_vectors)


def embedding_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether description embeddings separate films from series, using a linear probe's held-out accuracy."""
    embedded_titles = (
        title_text_embeddings(spark, data_dir)
        .filter(col("n_known") > 0)
        .join(load(spark, data_dir, "titles"), "title_id")
    )
    return content.embedding_probe(
        embedded_titles, "title_id", "title_type"
    ).withColumnRenamed("predicted", "predicted_type")


def similar_titles_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar titles for each title, by cosine similarity of keyword counts."""
    return content.similar_by_tags(load(spark, data_dir, "titles"))


def title_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baselines for content models: for each title, the top-rated other titles and as many random ones."""
    titles = load(spark, data_dir, "titles")
    top_rated = content.top_rated_items(titles).withColumnsRenamed(
        {"similar_id": "top_rated_id", "rating": "top_rating"}
    )
    return content.random_items(titles, slots=top_rated).withColumnRenamed(
        "similar_id", "random_id"
    )


def similar_titles_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find ten similar titles per title from tags and descriptions, using the distance with the best hit rate."""
    input_paths = table_path(data_dir, "titles"), table_path(data_dir, "word_vectors")
    return jobs.find_similar_titles(
        spark, *input_paths, output or new_temp_path(spark, "titles")
    )


def listening_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each user's ordered artist codes, holding out the last three. Writes both ID indexes to `output`."""
    output = output or new_temp_path(spark, "sequences")
    listens = load(spark, data_dir, "listens")

    def write_id_index(entity: str) -> DataFrame:
        return write_versioned_table(
            build_id_index(listens, f"{entity}_id", f"{entity}_code"),
            f"{output}/{entity}_codes",
        )

    user_index, artist_index = run_concurrently(
        spark, write_id_index, ("user", "artist")
    )
    sequences = collect_sequences(
        listens.join(artist_index, "artist_id"),
        ["user_id"],
        "artist_code",
        ["listen_id"],
        "played",
    )
    history_length = greatest(size("played") - HELD_OUT, lit(0))
    return sequences.join(user_index, "user_id").select(
        "user_id",
        "user_code",
        size("played").cast("long").alias("n_listens"),
        F.slice("played", 1, history_length).alias("history"),
        F.slice("played", history_length + 1, HELD_OUT).alias("held_out"),
    )


def popular_unseen_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the twenty most played artists that each user has not listened to."""
    return baselines.popular_unseen(
        _load_interactions(spark, data_dir)
    ).withColumnsRenamed({"item_id": "artist_id", "score": "plays"})


def recommendation_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the popularity baseline on each user's last three listens. Writes the mean metrics to `output`."""
    train_df, test_df = jobs.split_listens(load(spark, data_dir, "listens"), HELD_OUT)
    user_metrics = checkpoint(
        list_metrics(baselines.popular_unseen(train_df, users=test_df), test_df)
    )
    publish_metrics(
        spark,
        [mean_metrics(user_metrics)],
        f"{output or new_temp_path(spark, 'popularity')}/quality",
    )
    return user_metrics.withColumnsRenamed(
        {name: f"{name}_20" for name in ("precision", "recall", "ndcg")}
    )


def negative_samples(
    spark: SparkSession, data_dir: str, exponent: float = 0.0
) -> DataFrame:
    """Sample ten unplayed artists per played user-artist pair, as negatives for training ranking models."""
    return baselines.negative_samples(
        _load_interactions(spark, data_dir), 10, exponent
    ).withColumnRenamed("item_id", "artist_id")


def artist_recommender_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend twenty artists per user with a truncated SVD whose rank is tuned on held-out listens."""
    recs = jobs.recommend_artists(
        spark,
        table_path(data_dir, "listens"),
        output or new_temp_path(spark, "artists"),
    )
    return recs.withColumn(
        "n_components", get_json_object("setting", "$.rank").cast("int")
    ).drop("setting")


def implicit_factor_recommender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend twenty artists per user with confidence-weighted ALS; cold-start users get popular artists."""

    def recommend(train_df: DataFrame) -> DataFrame:
        recs = factorisation.implicit_als(train_df).recommend(train_df)
        return baselines.with_backfill(
            recs, train_df, _load_interactions(spark, data_dir)
        )

    return _evaluate_recommender(
        spark, data_dir, output or new_temp_path(spark, "implicit-als"), recommend
    )


def explicit_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend twenty artists per user with squared-loss matrix factorisation, rating every played pair 5.

    Writes the recommendations, their ranking metrics and the training RMSE to `output`.
    """
    output = output or new_temp_path(spark, "explicit-mf")

    def recommend(train_df: DataFrame) -> DataFrame:
        model = factorisation.explicit_mf(train_df, rating=PLAYED_RATING)
        publish_metrics(
            spark,
            [{"train_rmse": model.rating_error(train_df, PLAYED_RATING)}],
            f"{output}/fit",
        )
        return model.recommend(train_df)

    return _evaluate_recommender(spark, data_dir, output, recommend)


def ranking_factor_recommender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend twenty artists per user for each of the logistic, BPR and WARP losses. Writes metrics to `output`."""
    train_df, test_df = jobs.split_listens(load(spark, data_dir, "listens"), HELD_OUT)

    def fit_and_evaluate(loss: str) -> tuple[DataFrame, dict]:
        recs = checkpoint(contrastive.ranking_mf(train_df, loss).recommend(train_df))
        return recs, {"loss": loss, **mean_metrics(list_metrics(recs, test_df))}

    recs_by_loss, metrics = zip(*run_concurrently(spark, fit_and_evaluate, LOSSES))
    publish_metrics(
        spark, metrics, f"{output or new_temp_path(spark, 'ranking-mf')}/quality"
    )
    return union_tagged(dict(zip(LOSSES, recs_by_loss)), "loss").withColumnRenamed(
        "item_id", "artist_id"
    )


def sequence_embedding_recommender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend the twenty artists nearest to each user's latest listens, using item2vec embeddings."""
    output = output or new_temp_path(spark, "item2vec")
    return _evaluate_recommender(
        spark,
        data_dir,
        output,
        lambda train_df: contrastive.item2vec(train_df).recommend(train_df),
    )


def graph_convolution_recommender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend twenty artists per user with a two-layer LightGCN over the user-artist graph."""
    output = output or new_temp_path(spark, "lightgcn")

    def recommend(train_df: DataFrame) -> DataFrame:
        model, training_history = lightgcn(train_df)
        publish_metrics(spark, training_history, f"{output}/passes")
        return model.recommend(train_df)

    return _evaluate_recommender(spark, data_dir, output, recommend)


def neighbourhood_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict relevance grades as edge ratings of the query-document graph. Writes train and test RMSE to `output`."""
    docs = load(spark, data_dir, "judged_docs")
    edges = docs.selectExpr("doc_id", "query_id", "label AS rating").withColumn(
        "sample", random_label(["doc_id"], {"test": 0.1})
    )
    features = {"doc_id": docs.selectExpr("doc_id AS id", "features AS vec")}
    predictions = checkpoint(
        convolution.neighbourhood_rating_model(
            edges, features, ("query_id", "doc_id"), dimension=16
        )
    )
    rmse_rows = (
        predictions.groupBy("sample")
        .agg(rmse("predicted_rating", "rating").alias("rmse"))
        .collect()
    )
    publish_metrics(
        spark,
        [row.asDict() for row in rmse_rows],
        f"{output or new_temp_path(spark, 'ratings')}/errors",
    )
    return predictions


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest twenty friends per user by mutual friends, giving low-degree users more weight."""
    n_users = load(spark, data_dir, "friendships").agg(count_distinct("uid")).scalar()
    suggestions = social.friends_of_friends(
        _load_symmetric_edges(spark, data_dir), n_users
    )
    return suggestions.withColumnsRenamed(
        {"user_id": "uid", "item_id": "suggested_uid"}
    )


def degree_weighted_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty non-friends per user in proportion to their degree, as a baseline for graph models."""
    return social.degree_weighted_random(_load_symmetric_edges(spark, data_dir)).toDF(
        "uid", "rank", "suggested_uid", "suggested_degree"
    )


def sample_friend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the users with all their edges, holding out 10% of each user's edges for testing."""
    return social.sample_graph(_load_symmetric_edges(spark, data_dir))


def random_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five ten-step random walks per user, biased to return (p = 0.25) and to explore (q = 0.5)."""
    return social.random_walks(_load_symmetric_edges(spark, data_dir), p=0.25, q=0.5)


def friend_recommender_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest twenty friends per user from random-walk embeddings, validated on held-out edges and then refitted."""
    return jobs.suggest_friends(
        spark,
        table_path(data_dir, "friendships"),
        output or new_temp_path(spark, "friends"),
    )
