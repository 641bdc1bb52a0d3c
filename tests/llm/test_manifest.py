"""Tests for Merkle manifests against a reference tree. Tampered documents are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import isnull

from pagelake.llm.manifest import Manifest, proof_digest, write_manifest
from pagelake.llm.midstates import ParentNode, compute_root_from_proof
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha256_hex(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof path of (left, right) siblings per level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for leaf_index, path in enumerate(paths):
            group_index, slot = divmod(leaf_index // span, 16)
            path.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        nodes, span = [sha256_hex(*group) for group in groups], span * 16
    return nodes[0], paths


def reference_manifest_rows(rows: list[tuple], tamper=lambda row: row) -> list[tuple]:
    """Return each row's `doc_id`, leaf, subroot, root, proof digest, recomputed root and verified flag."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        reference_merkle_tree(list(map(plain_leaf, by_source[source])))
        for source in sources
    ]
    root, subroot_paths = reference_merkle_tree([subroot for subroot, _ in trees])
    results = []
    for source, (subroot, paths), subroot_path in zip(sources, trees, subroot_paths):
        for row, path in zip(by_source[source], paths):
            computed_hash = plain_leaf(tamper(row))
            for left, right in path + subroot_path:
                computed_hash = sha256_hex(left, computed_hash, right)
            proof = sha256_hex(*[left + right for left, right in path + subroot_path])
            results.append(
                (
                    row[0],
                    plain_leaf(row),
                    subroot,
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return sort_rows(results)


def collect_verification_results(manifest: Manifest, docs) -> list[tuple]:
    results = manifest.verify(docs).withColumn("proof", proof_digest())
    columns = ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    return collect_sorted_rows(results, *columns)


def make_source_rows(sizes: list[int]) -> list[tuple]:
    names = [f"source {index}" for index, size in enumerate(sizes) for _ in range(size)]
    ids = random.Random(1).sample(range(-(10**12), 10**12), len(names))
    return [
        (doc_id, name, "en", 9, f"Text {doc_id}") for doc_id, name in zip(ids, names)
    ]


@pytest.mark.parametrize(
    ("sizes", "tile_levels"),
    [
        ([1], 3),
        ([1, 2, 15, 16, 17, 255, 256, 257, 4096, 4097], 3),
        ([1, 16, 17, 256, 257, 273, *[1] * 251], 1),
    ],
)
def test_manifest_matches_reference_across_tree_shapes(
    spark, tmp_path, sizes, tile_levels
):
    def tamper(row: tuple) -> tuple:
        return (*row[:-1], row[-1].lower()) if row[0] % 3 == 0 else row

    rows = make_source_rows(sizes)
    docs, tampered_docs = (
        spark.createDataFrame(data, SCHEMA) for data in (rows, list(map(tamper, rows)))
    )
    manifest = write_manifest(docs, f"{tmp_path}/manifest", tile_levels=tile_levels)
    assert collect_verification_results(
        manifest, tampered_docs
    ) == reference_manifest_rows(rows, tamper)


def test_nulls_ties_duplicates_and_long_texts_match_reference(spark, tmp_path):
    sources = [None, "", "Z", "a", "é", "\uffff", "𠮷"]
    texts = [*EDGE_CASE_TEXTS, "-", "1:x", " " * 2_000_000]
    rows = [
        (n, sources[n % len(sources)], None, -n, text) for n, text in enumerate(texts)
    ]
    rows += [
        (None, "a", "en", None, "x"),
        (None, "a", "en", None, "y"),
        (3, "a", "", 0, ""),
    ]
    rows += [(50, "Z", "en", 1, "copy")] * 40
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    manifest = write_manifest(docs, f"{tmp_path}/odd [1]", tile_levels=1)
    assert collect_verification_results(
        manifest, docs.repartition(4)
    ) == reference_manifest_rows(rows)
    assert manifest.differences(docs).isEmpty()


def test_stored_manifest_detects_moved_missing_added_and_duplicated_documents(
    spark, tmp_path
):
    rows = [(n, "ab"[n % 2], "en", 1, "x") for n in range(40)]
    write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "manifest"))
    moved = (0, "b", "en", 1, "x")
    added = (99, "a", "en", 1, "x")
    tampered_docs = spark.createDataFrame([moved, *rows[2:], rows[5], added], SCHEMA)

    manifest = Manifest(spark, str(tmp_path / "manifest"))
    failed = manifest.verify(tampered_docs).filter("NOT verified")
    assert collect_sorted_rows(
        failed.select("doc_id", "found_leaf", isnull("folded_root"))
    ) == [
        (0, plain_leaf(moved), False),
        (1, None, True),
    ]
    assert collect_sorted_rows(
        manifest.differences(tampered_docs), "doc_id", "source", "n_recorded", "n_found"
    ) == [
        (0, "a", 1, 0),
        (0, "b", 0, 1),
        (1, "b", 1, 0),
        (5, "b", 1, 2),
        (99, "a", 0, 1),
    ]
    proofs = manifest.proofs().collect()
    assert [compute_root_from_proof(row.leaf, row.proof) for row in proofs] == [
        manifest.root
    ] * len(rows)
    assert compute_root_from_proof(plain_leaf(added), proofs[0].proof) != manifest.root
    assert set(collect_sorted_rows(manifest.subroots())) == {
        (row.source, row.subroot) for row in proofs
    }


def test_empty_corpus_has_no_root_and_manifest_cannot_be_overwritten(spark, tmp_path):
    empty_docs = spark.createDataFrame([], SCHEMA)
    manifest = write_manifest(empty_docs, str(tmp_path / "manifest"))
    assert (
        manifest.root is None
        and collect_verification_results(manifest, empty_docs) == []
    )
    with pytest.raises(Exception, match="already exists"):
        write_manifest(empty_docs, str(tmp_path / "manifest"))


def test_fold_resumes_from_midstate_without_reading_left_siblings():
    children = [sha256_hex(str(index)).encode() for index in range(16)]
    parent = ParentNode(children)
    replacement = sha256_hex("other").encode()
    for slot in range(16):
        parent._children = b"?" * 64 * (slot + 1) + b"".join(children[slot + 1 :])
        updated_children = b"".join(
            [*children[:slot], replacement, *children[slot + 1 :]]
        )
        assert (
            parent.fold(slot, replacement).decode()
            == hashlib.sha256(updated_children).hexdigest()
        )
        assert parent.fold(slot, children[slot]) == parent.digest
