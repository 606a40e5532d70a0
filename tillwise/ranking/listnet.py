"""ListNet (Cao et al. 2007): a small network trained on the softmax over each query's documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    inline,
    lit,
    log,
    sort_array,
    struct,
)

from tillwise.functions.hashing import uniform_index
from tillwise.models.network import Network, train_network
from tillwise.models.saving import Fitted
from tillwise.operators.relational import with_group_aggregates
from tillwise.ranking.metrics import mean_ndcg
from tillwise.ranking.scaling import scale_within_group
from tillwise.session import run_concurrently
from tillwise.sources.storage import checkpoint

# Queries with more documents are split into blocks of about this size, which share one softmax.
DOCS_PER_BLOCK = 1024
_BLOCK_KEYS = ["query_id", "part"]


@dataclass(frozen=True)
class ListNet(Fitted):
    dimension: int
    network: Network

    def transform(self, df: DataFrame) -> DataFrame:
        scaled = scale_within_group(df, ["query_id"], "features", self.dimension)
        return scaled.withColumn("score", self.network.score("features"))


def build_query_blocks(docs: DataFrame) -> DataFrame:
    """Collect documents into `entries`, one row per query and `part`; `is_long` flags queries above the block size."""
    block_index = uniform_index(ceil(col("n_docs") / DOCS_PER_BLOCK), "list", "doc_id")
    return (
        with_group_aggregates(docs, ["query_id"], n_docs=count("*"))
        .groupBy(
            "query_id",
            block_index.alias("part"),
            (col("n_docs") > DOCS_PER_BLOCK).alias("is_long"),
        )
        .agg(
            sort_array(collect_list(struct("doc_id", "label", "features"))).alias(
                "entries"
            )
        )
    )


def with_other_blocks_logsumexp(blocks: DataFrame, network: Network) -> DataFrame:
    """Add `rest` to the blocks of long queries: the log-sum-exp of the other blocks' scores and of their labels."""
    docs = blocks.filter("is_long").select(*_BLOCK_KEYS, inline("entries"))
    scored = checkpoint(
        docs.select(*_BLOCK_KEYS, network.score("features").alias("score"), "label")
    )
    with_max = with_group_aggregates(
        scored, ["query_id"], top_score=F.max("score"), top_label=F.max("label")
    )
    logsumexp_cols = []
    for name in ("score", "label"):
        block_sum = F.sum(exp(col(name) - col(f"top_{name}")))
        other_blocks_sum = (
            F.sum(block_sum).over(Window.partitionBy("query_id")) - block_sum
        )
        logsumexp_cols.append(
            coalesce(F.max(f"top_{name}") + log(other_blocks_sum), lit(float("-inf")))
        )
    return blocks.join(
        with_max.groupBy(*_BLOCK_KEYS).agg(array(*logsumexp_cols).alias("rest")),
        _BLOCK_KEYS,
        "left",
    )


def fit_listnet(
    train: DataFrame,
    valid: DataFrame,
    dimension: int,
    hidden_size: int = 30,
    epochs: int = 5,
    steps_per_epoch: int = 5,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> tuple[ListNet, list[float | None]]:
    """Train a ListNet ranker and return it with the mean NDCG@10 on `valid` after each epoch.

    Each epoch runs `steps_per_epoch` batches of whole queries. Features must be scaled within queries.
    """
    blocks = checkpoint(build_query_blocks(train))

    def prepare_batch(batch: DataFrame, network: Network) -> DataFrame:
        return (
            batch
            if batch.filter("is_long").isEmpty()
            else checkpoint(with_other_blocks_logsumexp(batch, network))
        )

    def evaluate(network: Network) -> float | None:
        return mean_ndcg(valid.withColumn("score", network.score("features")))

    initial_network = Network.untrained(dimension, hidden_size, seed)
    no_long_queries = blocks.filter("is_long").isEmpty()
    networks = list(
        train_network(
            initial_network,
            blocks,
            ["query_id"],
            epochs,
            learning_rate,
            steps_per_epoch,
            None if no_long_queries else prepare_batch,
        )
    )
    return ListNet(dimension, networks[-1]), run_concurrently(
        train.sparkSession, evaluate, networks
    )
