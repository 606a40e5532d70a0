import hashlib
import zlib
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, size

from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from tests.support import collect_sorted_rows
from tillwise.llm import merkle, queries

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
FIELDS = queries.MANIFEST_FIELDS


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in row
        )
    )


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the root and each input node's proof, as a list of (left siblings, right siblings) per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [list(group) for group in batched(nodes, arity)]
        for proof, position in zip(proofs, positions):
            group = sibling_groups[position // arity]
            proof.append((group[: position % arity], group[position % arity + 1 :]))
        positions, nodes = [position // arity for position in positions], [
            sha256_hex(*group) for group in sibling_groups
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 2) -> list[tuple]:
    """Compute (row, leaf, subroot, root, proof) for every row by brute force."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            reference_leaf_digest(r),
        ),
    )
    groups = [list(members) for _, members in groupby(sorted_rows, lambda row: row[2])]
    subtrees = [
        reference_merkle_tree([reference_leaf_digest(row) for row in members], arity)
        for members in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, reference_leaf_digest(row), subroot, root, leaf_proof + subroot_proof)
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(members, leaf_proofs)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # The last two languages sort in opposite order in UTF-8 and UTF-16.
    lang_counts = {"en": 70, None: 5, "": 1, "de": 16, "Z": 2, "￮": 17, "😀": 3}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    texts = [*EDGE_CASE_TEXTS, "-", random_text(50_000, 0)]
    docs = [
        (i * 37 % 200 - 20, "web", lang, i or None, texts[i % len(texts)])
        for i, lang in enumerate(langs)
    ]
    return [
        *docs,
        docs[3],
        (docs[3][0], None, "en", 1, "same id"),
        (None, None, None, None, None),
    ]


@pytest.mark.parametrize("arity, block_nodes", [(2, 1024), (2, 4), (3, 10)])
def test_proofs_match_reference_tree_for_any_block_size(
    table, rows, many_partitions, arity, block_nodes
):
    manifest = merkle.build_manifest(
        table(rows, DOC_SCHEMA), FIELDS, ["lang"], arity=arity, block_nodes=block_nodes
    )
    manifest = manifest.withColumn(
        "folded", merkle.folded_root("leaf", "proof")
    ).collect()
    expected = sorted(entry[1:] for entry in reference_manifest(rows, arity))
    assert (
        sorted(
            (row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
            for row in manifest
        )
        == expected
    )
    assert all(row.folded == row.root for row in manifest)


def test_verification_fails_only_for_tampered_documents(spark, table, rows, tmp_path):
    table(
        [(*row, "clash") for row in rows], f"{DOC_SCHEMA}, leaf string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        is_tampered = (
            None not in (row[0], row[3]) and zlib.crc32(str(row[0]).encode()) % 7 == 0
        )
        computed_root = (
            reference_leaf_digest((*row[:3], row[3] + 1, row[4]))
            if is_tampered
            else leaf
        )
        for left, right in proof:
            computed_root = sha256_hex(*left, computed_root, *right)
        siblings_digest = sha256_hex(
            *(digest for left, right in proof for digest in left + right)
        )
        expected.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                siblings_digest,
                computed_root,
                not is_tampered,
            )
        )
    assert 0 < sum(not row[-1] for row in expected) < len(rows)
    assert sorted(
        map(tuple, queries.document_manifest(spark, str(tmp_path)).collect()), key=str
    ) == sorted(expected, key=str)


def test_manifest_avoids_joins_and_overwrites_conflicting_columns(spark):
    df = spark.range(100).selectExpr(
        "id AS rank", "'kept' AS digest", "'replaced' AS root"
    )
    manifest = merkle.build_manifest(
        df, ["rank"], order=["rank"], keep=["digest", "root"], block_nodes=16
    )
    assert manifest.columns == ["rank", "digest", "leaf", "subroot", "root", "proof"]
    assert collect_sorted_rows(
        manifest.select(
            "digest", size("proof"), col("root") == col("subroot")
        ).distinct()
    ) == [("kept", 7, True)]
    grouped_manifest = merkle.build_manifest(
        df.withColumn("odd", col("rank") % 2), ["rank"], ["odd"], ["rank"]
    )
    assert "Join" not in grouped_manifest._jdf.queryExecution().sparkPlan().toString()


def test_single_leaf_is_the_root_and_empty_table_has_empty_manifest(table):
    row = (1, "web", "en", 2, "é!")
    leaf = sha256_hex("1:13:web2:en1:23:é!")
    assert collect_sorted_rows(
        merkle.build_manifest(table([row], DOC_SCHEMA), FIELDS, ["lang"])
    ) == [("en", 1, leaf, leaf, leaf, [])]
    assert (
        merkle.build_manifest(table([], DOC_SCHEMA), FIELDS, ["lang"]).collect() == []
    )
