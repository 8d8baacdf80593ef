"""Test the Merkle manifest against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import pytest

from hubsync.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    compare_manifests,
    build_inclusion_proofs,
    find_unlisted_documents,
    verify_documents,
)
from hubsync.llm.queries import manifest_audit
from hubsync.session import own_scratch


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    values = map(doc.get, FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // fanout], pos % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(docs: list[dict], fanout: int) -> list[tuple]:
    """Return (doc_id, source, leaf, subroot, root, proof) for each document."""

    def sort_key(doc: dict) -> tuple:
        source, doc_id = doc.get("source"), doc["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(doc),
        )

    groups = [
        list(g)
        for _, g in groupby(sorted(docs, key=sort_key), lambda doc: doc.get("source"))
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (
            doc["doc_id"],
            doc.get("source"),
            leaf_of(doc),
            subroot,
            root,
            (*leaf_proof, *subroot_proof),
        )
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for doc, leaf_proof in zip(group, leaf_proofs)
    ]


def collect_proofs(manifest: Manifest) -> Counter:
    rows = build_inclusion_proofs(manifest).collect()
    return Counter((*row[:-1], tuple(map(tuple, row.proof))) for row in rows)


def test_proofs_match_reference_across_tree_shapes(corpus):
    # U+FF5E sorts before the emoji in UTF-8 byte order, but after it in UTF-16.
    sizes = {
        None: 2,
        "": 1,
        "B": 3,
        "a": 4,
        "b": 9,
        "c": 10,
        "é": 28,
        "～": 1,
        "😀": 7,
        "z": 1,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = [
        {
            "doc_id": n * 37 % 101 - 50,
            "source": source,
            "text": f"Text {n}",
            "n_chars": n,
        }
        for n, source in enumerate(sources)
    ]
    assert collect_proofs(build_manifest(corpus(*docs), fanout=3)) == Counter(
        reference_manifest(docs, 3)
    )


def test_each_edge_case_row_has_a_verifiable_leaf(corpus):
    texts = [None, "", "-", "é" * 3_000_000]
    docs = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    docs += [{"doc_id": doc_id, "text": text} for doc_id in (None, 9) for text in "aab"]
    manifest = build_manifest(corpus(*docs))
    assert collect_proofs(manifest) == Counter(reference_manifest(docs, 16))
    assert [
        row.verified for row in verify_documents(corpus(*docs), manifest).collect()
    ] == [1] * 10


def test_saved_manifest_detects_changed_missing_and_added_documents(
    spark, corpus, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))
    with own_scratch(spark):
        build_manifest(corpus("kept", "Changed", "missing"), fanout=2).save(
            str(tmp_path)
        )
    manifest = Manifest.load(spark, str(tmp_path))

    modified_df = corpus("kept", "changed", {"doc_id": 5, "text": "added"})
    unchanged, changed, missing = sorted(
        verify_documents(modified_df, manifest).collect()
    )
    assert [row.verified for row in (unchanged, changed, missing)] == [
        True,
        False,
        False,
    ]
    parent_hash = digest(unchanged.leaf, leaf_of({"doc_id": 1, "text": "changed"}))
    tampered_root = digest(parent_hash, digest(missing.leaf))
    assert [row.folded_root for row in (unchanged, changed, missing)] == [
        manifest.root,
        tampered_root,
        None,
    ]
    assert sorted(
        row.doc_id for row in find_unlisted_documents(modified_df, manifest).collect()
    ) == [1, 5]


def test_compare_manifests_reports_changes_between_releases(corpus):
    def make_manifest(*rows: tuple, **kwargs) -> Manifest:
        docs = (dict(zip(("source", "doc_id", "text"), row)) for row in rows)
        return build_manifest(corpus(*docs), **kwargs)

    def collect_changes(*manifests: Manifest) -> Counter:
        return Counter(map(tuple, compare_manifests(*manifests).collect()))

    unchanged = [("same", 1, "a"), ("web", 2, "b"), ("web", 3, "c")]
    before = make_manifest(
        *unchanged, (None, 4, None), ("web", 5, "moves"), ("gone", None, "d")
    )
    after = make_manifest(*unchanged, unchanged[2], (None, 4, ""), ("new", 5, "moves"))
    assert collect_changes(before, after) == {
        ("web", 3, "added"): 1,
        (None, 4, "changed"): 1,
        ("web", 5, "removed"): 1,
        ("new", 5, "added"): 1,
        ("gone", None, "removed"): 1,
    }
    assert not collect_changes(after, after)
    assert [change for *_, change in collect_changes(before, make_manifest())] == [
        "removed"
    ] * 6
    with pytest.raises(ValueError, match="fields"):
        compare_manifests(before, make_manifest(fields=["text"]))


def test_single_leaf_is_the_root(corpus):
    leaf = leaf_of({"doc_id": 0, "text": "alone"})
    actual = manifest_audit(corpus("alone"), corpus("alone")).collect()
    assert actual == [(0, leaf, leaf, leaf, digest(), leaf, True)]


def test_empty_corpus(corpus):
    manifest = build_manifest(corpus())
    assert manifest.root is None
    assert verify_documents(corpus("unknown"), manifest).count() == 0


def test_rejects_fanout_of_one(corpus):
    with pytest.raises(ValueError):
        build_manifest(corpus("a"), fanout=1)
