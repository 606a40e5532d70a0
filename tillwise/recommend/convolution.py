"""Graph convolution models that propagate embeddings and features along edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, transform

from tillwise.experiments.significance import mann_whitney
from tillwise.functions.columns import clamp, softplus, stack_variants, total
from tillwise.functions.vectors import dot, vector_mean
from tillwise.models.trees import fit_regressor, random_forest
from tillwise.operators.relational import join_group_values, with_group_aggregates
from tillwise.recommend.algebra import SparseMatrix
from tillwise.recommend.social import degrees
from tillwise.sources.storage import checkpoint


def normalised_adjacency(links: DataFrame) -> SparseMatrix:
    """Build the adjacency matrix of a symmetric graph, weighting each edge by 1 / sqrt(src degree * dst degree)."""
    degree_df = checkpoint(degrees(links))
    with_degrees = links.join(degree_df, "uid").join(
        degree_df.selectExpr("uid AS friend_uid", "degree AS friend_degree"),
        "friend_uid",
    )
    edges = with_degrees.selectExpr(
        "friend_uid AS src",
        "uid AS dst",
        "1 / sqrt(double(degree) * friend_degree) AS weight",
    )
    return SparseMatrix.for_repeated_use(
        edges, *degree_df.agg(total("degree"), count("*")).first()
    )


def propagate_embeddings(
    adjacency: SparseMatrix, vectors: DataFrame, dimension: int, layers: int = 2
) -> DataFrame:
    """Average the input vectors and `layers` successive neighbour aggregations, with one shuffle per layer."""
    summed = vectors
    for _ in range(layers):
        summed = adjacency.times(summed, dimension, plus=vectors)
    return summed.select(
        "id", transform("vec", lambda value: value / (layers + 1)).alias("vec")
    )


def score_triples(triples: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the inner products of `user` with `played` and with `unplayed` as `played_score` and `unplayed_score`."""
    joined = triples
    for role in ("user", "played", "unplayed"):
        joined = joined.join(
            vectors.select(col("id").alias(role), col("vec").alias(f"{role}_vec")), role
        )
    return joined.select(
        *triples.columns,
        *[
            dot("user_vec", f"{role}_vec").alias(f"{role}_score")
            for role in ("played", "unplayed")
        ],
    )


def bpr_metrics(scored: DataFrame, by: str) -> DataFrame:
    """Compute the mean `ranking_loss` and the `roc_auc` of played vs. unplayed scores per group of scored triples."""
    loss = softplus(col("unplayed_score") - col("played_score"))
    losses = scored.groupBy(by).agg(avg(loss).alias("ranking_loss"))
    labelled = scored.select(
        by,
        stack_variants(
            "pilot", "score", {True: "played_score", False: "unplayed_score"}
        ),
    )
    auc = col("u_pilot") / col("n_pilot") / col("n_control")
    return losses.join(
        mann_whitney(labelled, "score", [by]).select(by, auc.alias("roc_auc")), by
    )


def neighbourhood_features(
    edges: DataFrame,
    features: dict[str, DataFrame],
    sides: tuple[str, str],
    dimension: int,
) -> tuple[DataFrame, list[str]]:
    """Add endpoint features and their one-hop and two-hop means to each edge of a bipartite graph.

    `features` maps an endpoint column to its nodes' (id, vec) rows; a side may be omitted. Also returns the names of
    the new columns.
    """
    exprs: dict[str, Column] = {}
    joined = edges
    for side, vectors in features.items():
        src = side
        dst = next(other for other in sides if other != side)
        for hop in range(3):
            joined = join_group_values(
                joined, vectors.select("id", "vec").toDF(src, f"{side}_hop{hop}"), [src]
            )
            exprs |= {
                f"{side}_hop{hop}_{i}": col(f"{side}_hop{hop}")[i]
                for i in range(dimension)
            }
            messages = join_group_values(
                edges.select(*sides),
                vectors.withColumnRenamed("id", src),
                [src],
                "inner",
            )
            vectors = messages.groupBy(col(dst).alias("id")).agg(
                vector_mean("vec", dimension).alias("vec")
            )
            src, dst = dst, src
        # Trees can't subtract features, so add the difference between a node and its two-hop mean explicitly.
        exprs |= {
            f"{side}_gap_{i}": exprs[f"{side}_hop0_{i}"] - exprs[f"{side}_hop2_{i}"]
            for i in range(dimension)
        }
    return joined.select(
        *edges.columns, *[column.alias(name) for name, column in exprs.items()]
    ), list(exprs)


def neighbourhood_rating_model(
    edges: DataFrame,
    features: dict[str, DataFrame],
    sides: tuple[str, str],
    dimension: int,
    seed: int = 0,
) -> DataFrame:
    """Add `predicted_rating` in [0, 5], trained on the `rating` of edges whose `sample` is 'train'.

    Edges are weighted by inverse frequency: the count of the most common training rating divided by the count of the
    edge's own rating.
    """
    feature_df, feature_cols = neighbourhood_features(edges, features, sides, dimension)
    feature_df = checkpoint(feature_df)
    is_train = col("sample") == "train"
    frequencies = with_group_aggregates(
        edges.filter(is_train).groupBy("rating").count(), [], commonest=F.max("count")
    )
    learner = random_forest(depth=6, min_leaf=10, features="onethird", seed=seed)
    train_df = feature_df.filter(is_train).join(frequencies, "rating")
    model = fit_regressor(
        train_df,
        sides,
        feature_cols,
        "rating",
        learner,
        weight=col("commonest") / col("count"),
    )
    return model.transform(feature_df).select(
        *edges.columns, clamp("prediction", 0.0, 5.0).alias("predicted_rating")
    )
