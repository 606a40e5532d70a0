"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before the pair search, so a group of exact duplicates costs only one row.
`pivots.find_close_pairs` produces edges between fingerprints, and the duplicate groups are the connected components.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct, xxhash64

from tillwise.config import require
from tillwise.llm.components import connected_components
from tillwise.llm.pivots import find_close_pairs
from tillwise.llm.tasks import with_arrow_columns, sanitize_text
from tillwise.operators.relational import unique_column_name, salted_join
from tillwise.sources.storage import stage

_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add `fingerprint`, the 64-bit SimHash of all word shingles in the text, including repeated shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated as a single
    shingle. Null texts and texts with no words get fingerprint 0.
    """
    require(shingle_words >= 1, "a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array):
        return [
            pa.array(
                [
                    fingerprint(value, shingle_words)
                    for value in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )
        ]

    return with_arrow_columns(
        docs, fingerprint_batch, "fingerprint long", sanitize_text(text)
    )


def _with_min_component_member(
    fingerprints: DataFrame, member: Column, max_distance: int
) -> DataFrame:
    """Add `first`, the minimum non-null `member` in the connected component of each row's fingerprint."""
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(member).alias("first"))
    )
    components = connected_components(
        find_close_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    connected = stage(distinct_fingerprints.join(components, "fingerprint"))
    component_mins = connected.groupBy("component").agg(F.min("first").alias("least"))
    connected_mins = salted_join(
        connected, component_mins, ["component"], ["fingerprint"]
    ).select("fingerprint", "least")
    min_members = distinct_fingerprints.join(
        connected_mins, "fingerprint", "left"
    ).withColumn("first", coalesce("least", "first"))
    return salted_join(
        fingerprints, min_members.drop("least"), ["fingerprint"], [member]
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's key, `fingerprint` and `component_id`, the minimum key in its connected component.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts share
    fingerprint 0, which is matched like any other. Rows with a null key are matched too but never supply the ID, so
    `component_id` is null only if every key in the component is null. Long texts are not truncated. Duplicate rows are
    preserved, empty input gives an empty result, and other columns are ignored.
    """
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    fingerprints = stage(with_fingerprints(texts, shingle_words).drop("text"))
    groups = _with_min_component_member(fingerprints, col("id"), max_distance)
    return groups.select(
        col("id").alias(key), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one full row per group from `near_duplicate_groups`.

    The row with the minimum key is kept, with null keys sorted last. Ties are broken by a hash of the text, then
    arbitrarily. Null and empty texts fall into the same group, and long texts are not truncated. Empty input gives an
    empty result. No column is added or modified, regardless of its name.
    """
    member_col = unique_column_name(docs, "_member")
    row_number_col = unique_column_name(docs, "_copy")
    keyed = docs.withColumn(
        member_col, struct(isnull(key), col(key).alias("id"), xxhash64(text))
    )
    texts = keyed.select(col(member_col).alias("member"), col(text).alias("text"))
    fingerprints = stage(with_fingerprints(texts, shingle_words).drop("text"))
    groups = _with_min_component_member(fingerprints, col("member"), max_distance)
    representatives = groups.filter(col("member") == col("first")).select(
        col("member").alias(member_col)
    )
    deduplicated = keyed.withColumn(
        row_number_col, row_number().over(Window.partitionBy(member_col).orderBy(key))
    ).filter(col(row_number_col) == 1)
    return deduplicated.join(representatives, member_col, "left_semi").drop(
        member_col, row_number_col
    )
