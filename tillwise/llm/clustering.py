"""Integer k-means clustering of embeddings, using scalar lookup tables in place of multiplications.

Quantised components have few distinct values, so each block of vectors is dictionary-encoded once per dimension. Each
iteration precomputes the squared difference between every distinct value and every centroid, so a distance is the sum
of one table lookup per dimension. All arithmetic is exact, so the result does not depend on partitioning. Vectors are
never shuffled; tasks emit only per-cluster totals.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    floor,
    lit,
    sha2,
    transform,
)

from tillwise.config import require
from tillwise.functions.vectors import is_valid_vector, to_matrix
from tillwise.llm.tasks import with_arrow_columns
from tillwise.sources.files import small_table
from tillwise.sources.storage import checkpoint

# Maximum number of vectors that share lookup tables, so that dictionary codes fit in 16 bits.
_BLOCK_ROWS = 1 << 14
_DISTANCES_AT_ONCE = 1 << 22


class CodedVectors(NamedTuple):
    """A dictionary-encoded block of vectors: per dimension, the distinct `values` and each vector's index into them."""

    values: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "CodedVectors":
        values, codes = zip(
            *(np.unique(column, return_inverse=True) for column in points.T)
        )
        return cls(list(values), np.array(codes, np.uint16))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and squared distance, breaking ties by the lowest centroid index."""
        distances = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        upper_bound = 0.0
        for values, codes, coordinates in zip(self.values, self.codes, centroids.T):
            upper_bound += np.square(
                values[[0, -1], None].astype(float) - coordinates
            ).max()
            distances += np.square(values[:, None] - coordinates).take(codes, axis=0)
        if upper_bound >= 2.0**63:
            raise OverflowError("squared distances exceed 64 bits; use a smaller scale")
        return distances.argmin(axis=1), distances.min(axis=1)

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return each cluster's vector sum, followed by its size and inertia, as arbitrary-precision integers."""
        labels, distances = self.nearest(centroids)
        order = np.argsort(labels, kind="stable")
        non_empty, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        totals = np.zeros((len(centroids), len(self.values) + 2), object)
        for dimension, (values, codes) in enumerate(zip(self.values, self.codes)):
            shifted_sums = np.add.reduceat((values - values[0])[codes[order]], starts)
            totals[non_empty, dimension] = shifted_sums.astype(object) + sizes.astype(
                object
            ) * int(values[0])
        totals[non_empty, -2] = sizes.astype(object)
        totals[non_empty, -1] = np.add.reduceat(distances[order].astype(object), starts)
        return totals


class Clustering(NamedTuple):
    """Centroids in units of 1 / `scale`, with each cluster's size and inertia (sum of squared distances)."""

    scale: int
    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per `cluster` with its `centroid`, `cluster_size`, `cluster_inertia` and total `inertia`."""
        cluster_stats = zip(self.centroids.tolist(), self.sizes, self.inertias)
        rows = [
            (cluster, *stats, sum(self.inertias))
            for cluster, stats in enumerate(cluster_stats)
        ]
        inertia_schema = "cluster_inertia decimal(38,0), inertia decimal(38,0)"
        return small_table(
            spark,
            rows,
            f"cluster int, centroid array<long>, cluster_size long, {inertia_schema}",
        )


def _quantise_vector(vector: str, scale: int) -> Column:
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def _rows_per_block(clusters: int) -> int:
    return max(1, min(_BLOCK_ROWS, _DISTANCES_AT_ONCE // clusters))


def _encode_blocks(points_df: DataFrame, block_rows: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                values, codes = CodedVectors.of(
                    to_matrix(batch["point"].slice(start, block_rows), np.int64)
                )
                yield pa.record_batch({"values": [values], "codes": [codes.tobytes()]})

    return points_df.select("point").mapInArrow(
        encode_partition, "values array<array<long>>, codes binary"
    )


def _cluster_totals(blocks_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum `CodedVectors.totals` over all blocks."""
    shape = len(centroids), centroids.shape[1] + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            for values, codes in zip(batch["values"], batch["codes"]):
                uniques = [dimension.values.to_numpy() for dimension in values]
                block = CodedVectors(
                    uniques,
                    np.frombuffer(codes.as_buffer(), np.uint16).reshape(
                        len(uniques), -1
                    ),
                )
                totals += block.totals(centroids)
        yield pa.record_batch(
            {
                "place": np.arange(totals.size),
                "total": pa.array(totals.ravel(), pa.decimal128(38)),
            }
        )

    partial_totals_df = blocks_df.mapInArrow(
        aggregate_partition, "place long, total decimal(38,0)"
    )
    total_rows = sorted(
        partial_totals_df.groupBy("place").agg(F.sum("total")).collect()
    )
    return np.array([int(total) for _, total in total_rows], object).reshape(shape)


def fit_centroids(
    df: DataFrame,
    clusters: int,
    dimension: int,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Clustering:
    """Run Lloyd's algorithm on all vectors, with components quantised to floor(`scale` * x).

    Centroids are initialised to the vectors with the lowest SHA-256 of "<seed>:<key>". Each iteration updates a
    centroid to the floor of its cluster's mean; centroids of empty clusters are unchanged.

    Vectors are skipped if they are null, have a length other than `dimension`, or contain a null or non-finite value.
    Duplicate rows are all counted. During initialisation, null keys sort last and equal keys are ordered by vector.
    The number of centroids is capped at the number of valid vectors, so empty input produces none. Raises an error if
    the range of the components could overflow a 64-bit squared distance.
    """
    require(
        clusters >= 1 and dimension >= 1 and rounds >= 0,
        "use at least one cluster and one dimension",
    )
    key_hash = sha2(concat(lit(f"{seed}:"), col(key).cast("string")), 256)
    valid_df = df.filter(is_valid_vector(vector, dimension))
    points_df = valid_df.select(
        key_hash.alias("lot"), _quantise_vector(vector, scale).alias("point")
    )
    initial_rows = points_df.orderBy(asc_nulls_last("lot"), "point").take(clusters)
    centroids = np.array([row.point for row in initial_rows], np.int64).reshape(
        -1, dimension
    )
    if not initial_rows:
        return Clustering(scale, centroids, [], [])

    blocks_df = checkpoint(_encode_blocks(points_df, _rows_per_block(clusters)))
    totals = _cluster_totals(blocks_df, centroids)
    for _ in range(rounds):
        sums, sizes = totals[:, :-2], totals[:, -2:-1]
        new_centroids = np.where(
            sizes > 0, sums // np.maximum(sizes, 1), centroids
        ).astype(np.int64)
        if (new_centroids == centroids).all():
            break
        centroids = new_centroids
        totals = _cluster_totals(blocks_df, new_centroids)
    return Clustering(scale, centroids, totals[:, -2].tolist(), totals[:, -1].tolist())


def assign_clusters(
    df: DataFrame, model: Clustering, vector: str = "embedding"
) -> DataFrame:
    """Keep rows with a valid vector and add their nearest `cluster` and squared `distance`, without a shuffle.

    Ties are broken by the lowest cluster index. Rows are assigned independently, including duplicates. Empty input or
    a model without centroids produces no rows, and existing columns with the output names are replaced.
    """
    centroids = model.centroids
    clusters, dimension = centroids.shape

    def assign_batch(points: pa.Array):
        return CodedVectors.of(to_matrix(points, np.int64)).nearest(centroids)

    valid_df = df.filter(is_valid_vector(vector, dimension) & lit(clusters > 0))
    chunk_size = dimension * _rows_per_block(max(clusters, 1))
    return with_arrow_columns(
        valid_df,
        assign_batch,
        "cluster int, distance long",
        _quantise_vector(vector, model.scale),
        chunk=chunk_size,
    )
