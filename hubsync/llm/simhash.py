"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before
the similarity search, so even a very large group of exact duplicates costs only one point.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from xxhash import xxh64_intdigest

from hubsync.llm.corpus import deduplicate_by_doc_id, exclude_documents
from hubsync.llm.vantage import find_spanning_pairs
from hubsync.llm.workers import make_arrow_udf
from hubsync.operators.components import connected_components
from hubsync.operators.grouping import aggregate_by
from hubsync.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Matches up to 256 KB of text, extended to the end of the current word.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``,
    and ``component_id`` is the smallest ID in the cluster. Rows are deduplicated by ID, null IDs
    are dropped and extra columns are ignored. Empty input produces an empty result.
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    return _cluster_fingerprints(simhashes(texts, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-ID row of each ``find_near_duplicates`` cluster, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    clusters = _cluster_fingerprints(simhashes(docs, shingle_words), max_distance)
    return exclude_documents(docs, clusters.filter("doc_id <> component_id"))


def simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row.

    The fingerprint is a bitwise majority vote over the XXH64 hashes of all shingles; ties leave the
    bit unset. Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text
    shorter than ``shingle_words`` words forms a single shingle. Null and blank texts hash to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    simhash_udf = make_arrow_udf(
        docs.sparkSession, hash_batch, "long", slice_bytes=2**20
    )
    return docs.select(
        "doc_id", simhash_udf(coalesce("text", lit(""))).alias("fingerprint")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = stage(fingerprints, "simhashes")
    points = stage(
        aggregate_by(fingerprints, ["fingerprint"], "min(doc_id) AS id"), "points"
    )
    roots = connected_components(find_spanning_pairs(points, max_distance))
    components = points.join(roots, expr("id = node"), "left").selectExpr(
        "fingerprint", "coalesce(root, id) AS component_id"
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk at a time to avoid holding all words of a long text in memory."""
    overlap, has_full_shingle = [], False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = overlap + chunk[0].lower().split()
        if len(words) >= shingle_words:
            has_full_shingle = True
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if overlap and not has_full_shingle:
        yield iter([b" ".join(overlap)])
