"""A Merkle manifest of a corpus: one root digest, and an inclusion proof for every document.

Each source has a tree over its documents, and a top tree combines the sources' subroots. A node is
labelled with the interval of leaf ranks that it covers, ``[low, high)``. Intervals nest, so a
node's parent is the node on the next level that contains it, and its siblings cover the rest of the
parent's interval. Proofs are built top-down with one join per level, where each join key holds one
parent and its children. This avoids key skew regardless of source size, and complete proofs are
never shuffled. Only built-in Spark functions are used.

Digests are SHA-256 in lower-case hexadecimal. A parent hashes its children's concatenated digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from hubsync.functions.sql import first_matching_label
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.operators.joins import lookup, with_membership_flag
from hubsync.operators.numbering import number_rows
from hubsync.session import stage
from hubsync.sinks.files import read_json_file, write_json_file

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before string, after string>>)"
_TABLES = ("leaves", "nodes", "subroots", "top_nodes")


@dataclass(frozen=True)
class Manifest:
    """The ``root`` digest (None for an empty corpus) and the leaves and inner nodes of all trees.

    An inner node lists the digests of its ``children``. Above each tree's root is a root marker
    (``crown``): a node without children that repeats the root's interval and digest.
    """

    root: str | None
    fanout: int
    fields: Sequence[str]
    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    top_nodes: DataFrame

    def save(self, path: str) -> None:
        """Write the manifest to a new directory so that it outlives the temporary staging files."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = {"root": self.root, "fanout": self.fanout, "fields": self.fields}
        write_json_file(self.leaves.sparkSession, f"{path}/manifest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by ``save``. Its tables are read lazily from ``path``."""
        metadata = read_json_file(spark, f"{path}/manifest.json")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no complete manifest.")
        return cls(
            **metadata,
            **{name: spark.read.parquet(f"{path}/{name}") for name in _TABLES},
        )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or as ``-`` if it is null."""
    string_columns = (col(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(c), lit(":"), c), lit("-")) for c in string_columns
    )
    return sha2(concat(*encoded), 256)


def build_manifest(
    docs: DataFrame, fanout: int = FANOUT, fields: Sequence[str] = FIELDS
) -> Manifest:
    """Build a manifest with one leaf per row, scanning ``docs`` once. Only ``fields`` are hashed.

    Leaves are sorted by ``doc_id`` and subroots by the bytes of ``source``, both ascending with
    nulls first. Ties on id are broken by digest, and duplicate rows each get a leaf. Null is
    distinct from the empty string, and text is never truncated. Empty input has no root.
    """
    if fanout < 2:
        raise ValueError("A node needs room for at least two children.")
    hashed = docs.select(
        "doc_id",
        struct("source").alias("tree"),
        leaf_digest(fields).alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    leaves = _assign_leaf_intervals(
        stage(hashed, "leaves"), "doc_id", "digest", "copy"
    ).drop("copy")
    nodes = _build_tree_nodes(leaves, fanout)
    root_markers = _get_root_markers(nodes).selectExpr(
        "0 AS tree", "digest", "struct(*) AS crown"
    )
    subroots = _assign_leaf_intervals(root_markers, "crown.tree")
    top_nodes = _build_tree_nodes(subroots, fanout)
    root = _get_root_markers(top_nodes).agg(F.max("digest")).first()[0]
    return Manifest(root, fanout, list(fields), leaves, nodes, subroots, top_nodes)


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    A proof has one step per ancestor, bottom-up, with the sibling digests ``before`` and ``after``.
    """
    return _build_leaf_proofs(manifest, manifest.leaves)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and its proof, without the rest of the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each proof from ``build_inclusion_proofs`` against the row of ``docs`` with its id.

    ``folded_root`` is the root recomputed from that row's digest, and ``verified`` is whether it
    matches the manifest's root. A missing document gives null and false. For duplicate ids, the row
    that matches the leaf is used, falling back to the one with the smallest digest. A row with a
    null id is only found if its digest matches.
    """
    doc_digests = stage(
        docs.select("doc_id", leaf_digest(manifest.fields).alias("digest")), "digests"
    )
    min_digests = aggregate_by(doc_digests, ["doc_id"], "min(digest) AS least")
    leaves = lookup(manifest.leaves, min_digests, ["doc_id"], spread_by="low")
    leaves = with_membership_flag(
        leaves, doc_digests.select("digest").distinct(), ["digest"], "fits"
    )
    proofs = _build_leaf_proofs(manifest, leaves, "IF(fits, digest, least) AS tried")
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof("tried", "proof")
    ).drop("tried")
    return recomputed.selectExpr("*", "folded_root <=> root AS verified")


def find_unlisted_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ``doc_id`` and ``digest`` of added or changed rows, which match no manifest leaf."""
    doc_digests = docs.select("doc_id", leaf_digest(manifest.fields).alias("digest"))
    return lookup(
        doc_digests,
        manifest.leaves.select("digest").distinct(),
        ["digest"],
        "left_anti",
    )


def compare_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return ``source``, ``doc_id`` and ``change`` for documents that differ between two releases.

    No text is read, and a source's leaves are compared only if its subroots differ. A change is
    'added' if the id only gained leaves in that source, 'removed' if it only lost some, and
    otherwise 'changed'. A new duplicate is therefore 'added', and a move to another source gives
    two rows. Ids and sources are compared null-safely. Either manifest may be empty.
    """
    if list(before.fields) != list(after.fields):
        raise ValueError("Manifests of different fields can't be compared.")
    signs = ((before, -1), (after, 1))
    subroots = stack(
        m.subroots.selectExpr("crown.tree", "digest", f"{s} AS n") for m, s in signs
    )
    changed_trees = stage(
        _find_unmatched_nodes(subroots, "tree").select("tree").distinct(),
        "changed-trees",
    )
    leaves = stack(m.leaves.withColumn("n", lit(s)) for m, s in signs)
    unmatched = _find_unmatched_nodes(
        lookup(leaves, changed_trees, ["tree"], "left_semi"), "tree", "doc_id"
    )
    change_sql = first_matching_label(
        {"added": "min(n) > 0", "removed": "max(n) < 0"}, "changed"
    )
    changes = aggregate_by(unmatched, ["tree", "doc_id"], f"{change_sql} AS change")
    return changes.select("tree.source", "doc_id", "change")


def _find_unmatched_nodes(nodes: DataFrame, *keys: str) -> DataFrame:
    return aggregate_by(nodes, [*keys, "digest"], "sum(n) AS n").filter("n <> 0")


def _assign_leaf_intervals(df: DataFrame, *order_by: str) -> DataFrame:
    return number_rows(df, ["tree"], order_by, "low").selectExpr("*", "low + 1 AS high")


def _build_tree_nodes(leaves: DataFrame, fanout: int) -> DataFrame:
    """Build inner nodes and root markers. A node alone in the first sibling group is the root."""
    levels, children = [], leaves
    is_root = f"low = 0 AND length(run) = {_DIGEST_HEX_LENGTH}"
    for level in count(1):
        sibling_groups = aggregate_by(
            children,
            ["tree", f"low DIV {fanout**level}"],
            "min(low) AS low",
            "max(high) AS high",
            "array_join(sort_array(collect_list(struct(low, digest))).digest, '') AS run",
        )
        nodes = sibling_groups.selectExpr(
            "tree",
            f"{level} AS level",
            "low",
            "high",
            f"IF({is_root}, run, sha2(run, 256)) AS digest",
            f"IF({is_root}, NULL, run) AS children",
        )
        levels.append(stage(nodes, "nodes"))
        children = levels[-1].filter("children IS NOT NULL")
        if children.isEmpty():
            return stack(levels)


def _get_root_markers(nodes: DataFrame) -> DataFrame:
    return nodes.filter("children IS NULL")


def _build_leaf_proofs(
    manifest: Manifest, leaves: DataFrame, *extra_columns: str
) -> DataFrame:
    """Propagate proofs down the top tree, then from each subroot down its source's tree."""
    top_marker = _get_root_markers(manifest.top_nodes).selectExpr(
        "*", "digest AS top", f"{_EMPTY_PROOF_SQL} AS proof"
    )
    subroots = _propagate_proofs(
        top_marker, manifest.top_nodes, manifest.subroots, manifest.fanout
    )
    root_markers = stage(
        subroots.selectExpr("crown.*", "digest AS top", "proof"), "crowns"
    )
    leaf_proofs = _propagate_proofs(
        root_markers, manifest.nodes, leaves, manifest.fanout
    ).withColumn("root", lit(manifest.root).cast("string"))
    columns = (
        "doc_id",
        "tree.source",
        "digest AS leaf",
        "top AS subroot",
        "root",
        "proof",
    )
    return leaf_proofs.selectExpr(*columns, *extra_columns)


def _propagate_proofs(
    root_markers: DataFrame, nodes: DataFrame, leaves: DataFrame, fanout: int
) -> DataFrame:
    """Propagate ``top`` and ``proof`` from root markers to leaves, prepending each proof step."""
    height = root_markers.agg(F.max("level")).first()[0] or 1
    parents = root_markers.filter(f"level = {height}")
    for level in range(height - 1, 0, -1):
        inner_nodes = nodes.filter(f"level = {level} AND children IS NOT NULL")
        parents = stack(
            [
                _join_to_parents(inner_nodes, parents, level, fanout),
                root_markers.filter(f"level = {level}"),
            ]
        )
    return _join_to_parents(leaves, parents, 0, fanout)


def _join_to_parents(
    nodes: DataFrame, parents: DataFrame, level: int, fanout: int
) -> DataFrame:
    """Join the nodes of one level to the parents whose intervals contain them.

    All nodes on a level have the same width except a tree's last, so a node's offsets from the ends
    of its parent's interval give the number of siblings on each side.
    """
    width = fanout**level
    bucket_sql = f"low DIV {width * fanout}"
    join_condition = f"""tree = parent.tree AND {bucket_sql} = parent.{bucket_sql}
        AND parent.low <= low AND high <= parent.high"""
    siblings_before = f"(low - parent.low) DIV {width}"
    siblings_after = f"(parent.high - high + {width - 1}) DIV {width}"
    step_sql = f"""named_struct(
        'before', left(parent.children, {_DIGEST_HEX_LENGTH} * int({siblings_before})),
        'after', right(parent.children, {_DIGEST_HEX_LENGTH} * int({siblings_after})))"""
    joined = nodes.join(
        parents.selectExpr("struct(*) AS parent").hint("merge"), expr(join_condition)
    )
    proof_sql = f"IF(parent.children IS NULL, parent.proof, array({step_sql}) || parent.proof) AS proof"
    return joined.selectExpr(*nodes.columns, "parent.top", proof_sql)
