"""Reference Merkle tree implementation used to validate the manifest."""

from collections import defaultdict
from hashlib import sha256
from itertools import batched


def hash_parts(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return hash_parts(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(node: str, proof) -> str:
    for left_siblings, right_siblings in proof:
        node = hash_parts(left_siblings, node, right_siblings)
    return node


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        batches = list(batched(nodes, fanout))
        for proof, (batch_idx, offset) in zip(
            proofs, (divmod(pos, fanout) for pos in positions), strict=True
        ):
            proof.append(
                (
                    "".join(batches[batch_idx][:offset]),
                    "".join(batches[batch_idx][offset + 1 :]),
                )
            )
        nodes, positions = [hash_parts(*batch) for batch in batches], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest_entries(rows, fanout: int = 2) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    ):
        groups[row[2]].append(row)
    groups = [
        groups[lang]
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [tree(list(map(leaf, group)), fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row[0], leaf(row), subroot, root, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]
