"""In-memory Merkle subtree for a single task, with cached SHA-256 midstates for fast rehashing.

A parent hashes its children's digests as hex text, so each child fills exactly one SHA-256 block.
The parent caches its hash state before each child. When a child is replaced, hashing resumes from
that midstate, which avoids rehashing the siblings to its left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

ARITY = 16

_DIGEST_HEX_LENGTH = 64
_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.string()})


class ParentNode:
    """An internal Merkle tree node with a cached midstate for each child."""

    def __init__(self, children: Sequence[bytes]):
        self._children = b"".join(children)
        self._midstates = []
        hasher = hashlib.sha256()
        for child in children:
            self._midstates.append(hasher.copy())
            hasher.update(child)
        self.digest = hasher.hexdigest().encode()

    @classmethod
    def above(cls, child: bytes, slot: int, siblings: str) -> ParentNode:
        """Build the parent of `child` from one proof step."""
        offsets = range(0, len(siblings), _DIGEST_HEX_LENGTH)
        sibling_digests = [
            siblings[start : start + _DIGEST_HEX_LENGTH].encode() for start in offsets
        ]
        return cls([*sibling_digests[:slot], child, *sibling_digests[slot:]])

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest recomputed with `replacement` as the child at `slot`."""
        hasher = self._midstates[slot].copy()
        hasher.update(replacement + self._children[(slot + 1) * _DIGEST_HEX_LENGTH :])
        return hasher.hexdigest().encode()

    def steps(self) -> list[tuple[int, bytes]]:
        """Return each child's proof step: its slot and its siblings, concatenated left to right."""
        joined = self._children
        offsets = range(0, len(self._children), _DIGEST_HEX_LENGTH)
        return list(
            enumerate(
                joined[:start] + joined[start + _DIGEST_HEX_LENGTH :]
                for start in offsets
            )
        )


class MerkleTile:
    """A Merkle subtree over adjacent nodes, with `digest` as its root.

    Even a single node gets `min_levels` parent levels, as required when its tree has other nodes.
    `proof` is the path from `digest` to the tree's root, as steps with `slot` and `siblings`.
    """

    def __init__(
        self, nodes: Sequence[bytes], min_levels: int = 0, proof: Sequence = ()
    ):
        self._n_nodes, self._levels = len(nodes), []
        while len(nodes) > 1 or len(self._levels) < min_levels:
            level = [
                ParentNode(nodes[start : start + ARITY])
                for start in range(0, len(nodes), ARITY)
            ]
            self._levels.append(level)
            nodes = [parent.digest for parent in level]
        self.digest = child = nodes[0]
        for step in proof:
            self._levels.append(
                [parent := ParentNode.above(child, step["slot"], step["siblings"])]
            )
            child = parent.digest
        n_tile_levels = len(self._levels) - len(proof)
        self._shifts = [0] * n_tile_levels + [step["slot"] for step in proof]

    def fold(self, index: int, replacement: bytes) -> bytes:
        """Return the tree's root recomputed with `replacement` as the node at `index`."""
        for level, shift in zip(self._levels, self._shifts):
            index, slot = divmod(index + shift, ARITY)
            replacement = level[index].fold(slot, replacement)
        return replacement

    def proofs(self) -> pa.Array:
        """Return each node's inclusion proof, with steps ordered from the node to the root."""
        steps, positions = [], np.arange(self._n_nodes)
        indices = np.zeros((self._n_nodes, len(self._levels)), np.int64)
        for height, (level, shift) in enumerate(zip(self._levels, self._shifts)):
            indices[:, height] = len(steps) + positions + shift
            steps += [step for parent in level for step in parent.steps()]
            positions //= ARITY
        offsets = np.arange(self._n_nodes + 1) * len(self._levels)
        return pa.ListArray.from_arrays(
            offsets, pa.array(steps, _PROOF_STEP_TYPE).take(indices.ravel())
        )


def compute_root_from_proof(leaf: str, proof: Sequence) -> str:
    """Compute the root from a leaf and its proof, so a document can be verified without Spark."""
    return MerkleTile([leaf.encode()], proof=proof).fold(0, leaf.encode()).decode()
