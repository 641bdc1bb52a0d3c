"""Merkle manifest for a corpus: a single root digest plus an inclusion proof for each document.

Each source's documents, ordered by id, are the leaves of a 16-ary Merkle tree. The roots of these
trees (subroots), ordered bytewise by source with null first, are the leaves of a top-level tree.

Trees are stored as tiers of tiles. A tile is one row with up to 4,096 adjacent nodes, and its
digest is a node in the next tier. Tasks therefore process a source one tile at a time, and the
proof from a tile to the root is shuffled once for all its documents. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from pagelake.llm.frames import ddl_to_arrow_schema, join_null_safe, build_record_batch
from pagelake.llm.midstates import ARITY, MerkleTile
from pagelake.operators.groups import with_row_number
from pagelake.storage.paths import escape_glob, scratch_scope, stage, write_new

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TILE_LEVELS = 3

_PROOF_SCHEMA = "array<struct<slot: int, siblings: string>>"
# A tile's `names` holds document ids, or source names in the top-level tree.
_TILE_SCHEMA = """
    tree string, tile long, is_top boolean, names array<{name}>, nodes array<string>, digest string
"""
_LOOKUP_SCHEMA = f"""
    tree string, position long, name {{name}}, digest string, top string, proof {_PROOF_SCHEMA},
    found string, folded string
"""
_SUMMARY_SCHEMA = (
    "root string, fields array<string>, tile_levels int, documents int, sources int"
)
_NAME_TYPES = {"documents": "long", "sources": "string"}


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<UTF-8 byte count>:<text>`, or `-` if null."""
    values = [col(f"`{name}`").cast("string") for name in fields]
    encoded = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in encoded]), 256)


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
    tile_levels: int = TILE_LEVELS,
) -> Manifest:
    """Write a manifest covering the `fields` of all documents to a new directory.

    Every row becomes a leaf, including duplicates. Null ids sort first, and ties are broken by
    leaf digest. Null and empty values hash differently, and a null source gets its own tree. The
    root of a single-node tree is the node itself, and the root of an empty corpus is None.
    `tile_levels` sets the number of tree levels per tile and does not affect any digest.
    """
    if tile_levels < 1:
        raise ValueError("tile_levels must be at least 1")
    spark = docs.sparkSession
    with scratch_scope(spark):
        # The unique row id lets range partitioning split even a large group of duplicate rows.
        leaves = stage(
            _compute_leaves(docs, fields).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        nodes = leaves.toDF("tree", "name", "digest", "row")
        numbered = with_row_number(
            nodes, ["tree"], ["name", "digest", "row"], "position"
        )
        doc_tiers = _write_tiers(numbered, f"{path}/documents", tile_levels)

        top_tiles = reduce(DataFrame.union, doc_tiers).filter("is_top")
        subroots = top_tiles.selectExpr("'' AS tree", "tree AS name", "digest")
        numbered = with_row_number(subroots, [], ["name"], "position")
        source_tiers = _write_tiers(numbered, f"{path}/sources", tile_levels)

    # Write the summary last, since it also marks the manifest as complete.
    sizes = {
        "tile_levels": tile_levels,
        "documents": len(doc_tiers),
        "sources": len(source_tiers),
    }
    metadata = [
        lit(value).alias(name) for name, value in {"fields": [*fields], **sizes}.items()
    ]
    write_new(
        source_tiers[-1].agg(F.max("digest").alias("root"), *metadata),
        f"{path}/summary",
    )
    return Manifest(spark, path)


class Manifest:
    """A stored manifest, with its `root` digest and the `fields` it covers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._summary = self._read("summary", _SUMMARY_SCHEMA).first()
        self.root, self.fields = self._summary.root, self._summary.fields
        self._width = ARITY**self._summary.tile_levels

    def leaves(self) -> DataFrame:
        """Return each document's `source`, `doc_id`, `leaf` and `position` within its source."""
        return (
            self._tiers("documents")[0]
            .selectExpr("tree", "tile", "posexplode(arrays_zip(names, nodes))")
            .selectExpr("tree", "col.names", "col.nodes", f"tile * {self._width} + pos")
            .toDF("source", "doc_id", "leaf", "position")
        )

    def subroots(self) -> DataFrame:
        """Return each `source` and its `subroot`, for finding sources that differ between manifests."""
        top_tiles = reduce(DataFrame.union, self._tiers("documents")).filter("is_top")
        return top_tiles.selectExpr("tree AS source", "digest AS subroot")

    def proofs(self) -> DataFrame:
        """Return `leaves` with `subroot`, `root` and a `proof` for `compute_root_from_proof`."""
        return self._documents(None).drop("found_leaf", "folded_root")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus by recomputing the root from each document and its proof.

        Returns the rows of `proofs` with `found_leaf` (the leaf digest in `docs`), `folded_root`
        (the root recomputed from it) and `verified`. Documents are matched by leaf digest first,
        then by id against rows not in the manifest, using the smallest digest if several match.
        Missing documents get nulls and fail verification. Use `differences` to find added rows.
        """
        actual = stage(
            _compute_leaves(docs, self.fields).select("doc_id", "leaf").distinct(),
            "found",
        )
        expected = self.leaves()
        expected_digests = expected.select("leaf").distinct()
        modified = actual.join(expected_digests, "leaf", "left_anti").groupBy("doc_id")
        modified = modified.agg(F.min("leaf").alias("found")).hint("rebalance")
        unmatched = expected.join(actual, "leaf", "left_anti")
        change = struct(col("position") % self._width, col("found").cast("binary"))
        changes = (
            join_null_safe(unmatched, modified, ["doc_id"], "left")
            .groupBy(
                col("source").alias("tree"), expr(f"position DIV {self._width} AS tile")
            )
            .agg(map_from_entries(collect_list(change)).alias("changes"))
        )
        return self._documents(changes).withColumn(
            "verified", expr("folded_root <=> root")
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return `source`, `doc_id` and `leaf` where `n_found` in `docs` differs from `n_recorded`."""
        expected = self.leaves().drop("position").withColumn("is_recorded", lit(True))
        combined = expected.union(
            _compute_leaves(docs, self.fields).select("*", lit(False))
        )
        count_exprs = [
            "count_if(is_recorded) AS n_recorded",
            "count_if(NOT is_recorded) AS n_found",
        ]
        counts = combined.groupBy("source", "doc_id", "leaf").agg(
            *map(expr, count_exprs)
        )
        return counts.filter("n_recorded != n_found")

    def _documents(self, changes: DataFrame | None) -> DataFrame:
        sources = self._opened(self._lowest_tiles("sources", None), "sources")
        subroot_proofs = sources.selectExpr(
            "name AS tree", "0L AS tile", "digest AS top", "proof"
        )
        tiles = self._lowest_tiles(
            "documents", subroot_proofs.withColumn("is_top", lit(True))
        )
        if changes is not None:
            tiles = join_null_safe(tiles, changes, ["tree", "tile"], "left")
        return self._opened(tiles, "documents").select(
            col("tree").alias("source"),
            col("name").alias("doc_id"),
            col("digest").alias("leaf"),
            "position",
            col("top").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            "proof",
            col("found").alias("found_leaf"),
            col("folded").alias("folded_root"),
        )

    def _lowest_tiles(
        self, tree_type: str, subroot_proofs: DataFrame | None
    ) -> DataFrame:
        """Propagate proofs down the tiers and return the leaf tiles, each with its proof."""
        inherited_proofs = None
        for tiles in reversed(self._tiers(tree_type)):
            if proof_dfs := [
                df for df in (subroot_proofs, inherited_proofs) if df is not None
            ]:
                proofs = reduce(DataFrame.unionByName, proof_dfs)
                tiles = join_null_safe(tiles, proofs, ["tree", "tile", "is_top"])
            else:
                tiles = tiles.selectExpr(
                    "*", "digest AS top", f"cast(array() AS {_PROOF_SCHEMA}) proof"
                )
            inherited_proofs = self._opened(tiles, tree_type).selectExpr(
                "tree", "position AS tile", "top", "proof", "false AS is_top"
            )
        return tiles

    def _opened(self, tiles: DataFrame, tree_type: str) -> DataFrame:
        """Explode tiles into one row per node, recomputing the root from each if they have `changes`."""
        schema = _LOOKUP_SCHEMA.format(name=_NAME_TYPES[tree_type])
        levels = self._summary.tile_levels
        arrow_schema = ddl_to_arrow_schema(schema)
        has_changes = "changes" in tiles.columns

        def explode_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                nodes = _digests_to_bytes(row["nodes"])
                tile = MerkleTile(
                    nodes, 0 if row["is_top"].as_py() else levels, row["proof"].as_py()
                )
                actual = roots = [None] * len(nodes)
                if has_changes:
                    changes = dict(row["changes"].as_py() or ())
                    actual = [
                        changes.get(index, node) for index, node in enumerate(nodes)
                    ]
                    roots = [
                        leaf and tile.fold(index, leaf)
                        for index, leaf in enumerate(actual)
                    ]
                tree, top = (
                    pa.repeat(row[name], len(nodes)) for name in ("tree", "top")
                )
                positions = row["tile"].as_py() * ARITY**levels + np.arange(len(nodes))
                node_columns = row["names"].values, row["nodes"].values
                columns = [
                    tree,
                    positions,
                    *node_columns,
                    top,
                    tile.proofs(),
                    actual,
                    roots,
                ]
                yield build_record_batch(columns, arrow_schema)

        return tiles.mapInArrow(explode_tiles, schema)

    def _tiers(self, tree_type: str) -> list[DataFrame]:
        schema = _TILE_SCHEMA.format(name=_NAME_TYPES[tree_type])
        return [
            self._read(f"{tree_type}/tier-{i}", schema)
            for i in range(self._summary[tree_type])
        ]

    def _read(self, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            escape_glob(f"{self._path}/{table}")
        )


def proof_digest() -> Column:
    """Return the SHA-256 of all sibling digests in `proof`, concatenated from leaf to root."""
    return sha2(array_join("proof.siblings", ""), 256)


def _compute_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    source = col("source").cast("string")
    doc_id = col("doc_id").cast("long")
    return docs.select(source, doc_id, leaf_digest(fields).alias("leaf"))


def _write_tiers(nodes: DataFrame, output_dir: str, levels: int) -> list[DataFrame]:
    """Build and write all tiers bottom-up from nodes with `tree`, `position`, `name` and `digest`."""
    tile_width, tiers = ARITY**levels, []

    @arrow_udf("string")
    def hash_tiles(tiles: pa.Array, is_top: pa.Array) -> pa.Array:
        pairs = zip(map(_digests_to_bytes, tiles), is_top.to_pylist())
        return pa.array(
            [MerkleTile(tile, 0 if top else levels).digest for tile, top in pairs],
            pa.string(),
        )

    while True:
        members = sort_array(collect_list(struct("position", "name", "digest")))
        tiles = (
            nodes.groupBy("tree", expr(f"position DIV {tile_width} AS tile"))
            .agg(members.alias("members"))
            # If a tree's only tile is full, it becomes the single node of a top tile in the next tier.
            .selectExpr(
                "tree",
                "tile",
                f"tile = 0 AND size(members) < {tile_width} AS is_top",
                "members.name AS names",
                "members.digest AS nodes",
            )
            .withColumn("digest", hash_tiles("nodes", "is_top"))
            .observe(
                observation := Observation(), expr("count_if(NOT is_top) AS n_open")
            )
        )
        tiers.append(
            write_new(tiles, f"{output_dir}/tier-{len(tiers)}", compression="zstd")
        )
        if not observation.get["n_open"]:
            return tiers
        nodes = tiers[-1].filter("NOT is_top")
        nodes = nodes.selectExpr(
            "tree", "tile AS position", "names[0] AS name", "digest"
        )


def _digests_to_bytes(digests: pa.ListScalar) -> list[bytes]:
    return digests.values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
