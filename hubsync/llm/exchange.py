"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

In each step, tasks find the best class for half of the words using the same class counts, and all
moves are applied at once (Uszkoreit and Brants, "Distributed Word Clustering for Large Scale
Class-Based Language Modeling in Machine Translation", 2008). A word's best class depends only on
its neighbour counts per class. Most words are counted and reassigned locally within their block.
For a large block, partial counts are computed per part and then merged.

Each step writes a new class table. Word ids are integers below 2**31, and the result is
independent of partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hubsync.llm.contexts import ContextTable, ContextPart
from hubsync.llm.workers import ROWS_PER_TASK, flatten_bytes, splitmix64
from hubsync.operators.grouping import aggregate_by
from hubsync.session import stage

log = logging.getLogger(__name__)

# Convergence threshold for a step's log-likelihood gain, in nats per token.
MIN_GAIN = 1e-3

_CLASSES_SCHEMA = "block long, classes array<short>"
_SPARSE_CELL_DTYPE = np.dtype([("cell", "<i4"), ("n", "<f8")])


def run_exchange_clustering(
    bigrams: DataFrame, n_words: int, n_classes: int, max_steps: int | None = None
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the words, returning a table of ``word`` and ``class`` and the class bigram counts.

    ``bigrams`` is the output of ``count_bigrams``. Without ``max_steps``, runs until convergence.
    """
    contexts = ContextTable.of(bigrams, n_words, n_classes)
    classes = contexts.dealt_in_turn(n_classes)
    current = contexts.with_classes(classes)
    counts = _count_class_bigrams(current, n_classes)
    for step in islice(count(), max_steps):
        new_classes = stage(_reassign_classes(current, counts, step), "classes")
        candidate = contexts.with_classes(new_classes)
        new_counts = _count_class_bigrams(candidate, n_classes)
        gain = (log_likelihood(new_counts) - log_likelihood(counts)) / max(
            counts.sum(), 1
        )
        log.info("Step %d of the clustering gains %.4f nats per token", step + 1, gain)
        if gain > 0:
            classes, counts, current, candidate = (
                new_classes,
                new_counts,
                candidate,
                current,
            )
        candidate.release()
        if step > 0 and gain <= MIN_GAIN:
            break
    current.release()
    return contexts.by_word(classes), counts


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood."""
    return _n_log_n(counts).sum() - 2 * _n_log_n(counts.sum(axis=1)).sum()


def gains_by_class(
    counts: np.ndarray,
    classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    repeats: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding a word to each class after removal from its own.

    ``classes`` gives its current class. ``after`` and ``before`` count its neighbours by class,
    excluding self-bigrams (``repeats``). Given one row per word, returns one row per word.
    """
    shape = after.shape
    (classes, repeats), (after, before) = np.atleast_1d(
        classes, repeats
    ), np.atleast_2d(after, before)
    current_cells = (np.arange(len(classes)), classes)
    diagonal = counts.diagonal()
    sizes = counts.sum(axis=1)
    word_counts = after.sum(axis=1) + repeats
    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains = (-2 * _n_log_n_delta(sizes, unique_counts[:, None]))[inverse]
    current_gains = 2 * _n_log_n_delta(sizes[classes], -word_counts)

    # Most words have neighbours in only a few classes, so visit only the nonzero cells.
    for matrix, added, opposite in ((counts, after, before), (counts.T, before, after)):
        nonzero = added > 0
        same_class_rows, nonzero[current_cells] = (
            np.flatnonzero(nonzero[current_cells]),
            False,
        )
        remaining = matrix.T[classes[same_class_rows]] - opposite[same_class_rows]
        gains[same_class_rows] += _n_log_n_delta(
            remaining, added[same_class_rows, classes[same_class_rows], None]
        )

        # Outside a word's current class, a cell's gain depends only on the count added to it.
        words, neighbour_classes = np.divmod(np.flatnonzero(nonzero), len(counts))
        deltas = added[words, neighbour_classes]
        unique_pairs, inverse = np.unique(
            deltas.astype(int) * len(counts) + neighbour_classes, return_inverse=True
        )
        pair_deltas, pair_classes = np.divmod(unique_pairs, len(counts))
        pair_gains = _n_log_n_delta(matrix.T[pair_classes], pair_deltas[:, None])
        pair_gains[np.arange(len(unique_pairs)), pair_classes] = 0
        _scatter_add_rows(gains, words, pair_gains, inverse)
        current_gains -= np.bincount(
            words,
            _n_log_n_delta(matrix[classes[words], neighbour_classes], -deltas),
            len(classes),
        )

    within_class = after + before + repeats[:, None]
    nonzero = np.divmod(np.flatnonzero(within_class > 0), len(counts))
    gains[nonzero] += _n_log_n_delta(diagonal[nonzero[1]], within_class[nonzero])
    gains[current_cells] = current_gains - _n_log_n_delta(
        diagonal[classes], -within_class[current_cells]
    )
    return gains.reshape(shape)


def _scatter_add_rows(
    out: np.ndarray, targets: np.ndarray, rows: np.ndarray, index: np.ndarray
) -> None:
    """Add ``rows[index]`` to ``out`` at ascending ``targets``, one row per target in each pass."""
    remaining = np.bincount(targets)
    active = np.flatnonzero(remaining)
    offsets = (np.cumsum(remaining) - remaining)[active]
    remaining = remaining[active]
    while len(active):
        out[active] += rows[index[offsets]]
        active = active[remaining > 1]
        offsets = offsets[remaining > 1] + 1
        remaining = remaining[remaining > 1] - 1


def _count_class_bigrams(contexts: ContextTable, n_classes: int) -> np.ndarray:
    def count_partition(parts: Iterator[ContextPart]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_classes**2)
        for part in parts:
            ((sizes, neighbours, n),) = part.sides
            cells = np.repeat(part.class_of(part.words).astype(int) * n_classes, sizes)
            cells += part.class_of(neighbours)
            np.add.at(counts, cells, n.astype(float))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = contexts.map_parts(
        count_partition, "cell long, n double", sides=["after"]
    )
    # Each task emits at most one row per cell, so one reducer can merge hundreds of task outputs.
    n_reducers = contexts.n_tasks * n_classes**2 // ROWS_PER_TASK + 1
    cells = aggregate_by(
        partial_counts.repartition(n_reducers), ["cell"], "sum(n) AS n"
    ).toArrow()
    counts = np.zeros((n_classes, n_classes))
    counts.put(cells["cell"], cells["n"])
    return counts


def _reassign_classes(
    contexts: ContextTable, counts: np.ndarray, step: int
) -> DataFrame:
    """Compute the next class table. Parts of large blocks emit sparse counts that are then merged."""
    n_words = contexts.n_words
    n_blocks = contexts.n_blocks
    width = 2 * len(counts) + 1

    def get_active_mask(block: int) -> np.ndarray:
        """Select this step's words. Each pair of steps covers all words, using a new split."""
        return (
            splitmix64(np.arange(block, n_words, n_blocks)) >> (step // 2 % 64) & 1
            == step % 2
        )

    def process_parts(parts: Iterator[ContextPart]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            classes = part.class_of(part.words)
            active = get_active_mask(part.block)
            neighbour_counts = _count_neighbour_classes(part, active, len(counts))
            if part.is_whole:
                classes[active], sparse_counts = (
                    _select_best_classes(classes[active], neighbour_counts, counts),
                    b"",
                )
            else:
                fields = [
                    np.flatnonzero(neighbour_counts),
                    neighbour_counts[neighbour_counts > 0],
                ]
                sparse_counts = np.rec.fromarrays(
                    fields, dtype=_SPARSE_CELL_DTYPE
                ).tobytes()
            yield _build_class_batch(part.block, classes).append_column(
                "filled", pa.array([sparse_counts])
            )

    def merge_and_reassign(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        neighbour_counts = 0.0
        for batch in batches:
            block = batch["block"][0].as_py()
            classes = np.array(batch["classes"][0].values)
            active = get_active_mask(block)
            sparse_counts = flatten_bytes(batch["filled"])[0].view(_SPARSE_CELL_DTYPE)
            if len(sparse_counts):
                neighbour_counts += np.bincount(
                    sparse_counts["cell"], sparse_counts["n"], active.sum() * width
                )
        if np.any(neighbour_counts):
            classes[active] = _select_best_classes(
                classes[active], neighbour_counts.reshape(-1, width), counts
            )
        yield _build_class_batch(block, classes)

    part_results = contexts.map_parts(
        process_parts, f"{_CLASSES_SCHEMA}, filled binary"
    )
    if not contexts.has_large_blocks:
        return part_results.drop("filled")
    return (
        part_results.groupBy("block")
        .applyInArrow(merge_and_reassign, _CLASSES_SCHEMA)
        .coalesce(contexts.n_tasks)
    )


def _count_neighbour_classes(
    part: ContextPart, active: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count each active word's neighbours by side and class, along with its self-bigrams."""
    width = 2 * n_classes + 1
    # Inactive words all map to a dummy first row, which is dropped from the result.
    starts = np.cumsum(active) * active * width
    neighbour_counts = np.zeros((active.sum() + 1) * width)
    for side, (sizes, neighbours, n) in enumerate(part.sides):
        cells = np.repeat(starts + side * n_classes, sizes)
        cells += part.class_of(neighbours)
        np.add.at(neighbour_counts, cells, n.astype(float))
    sizes, neighbours, n = part.sides[0]
    self_bigrams = np.flatnonzero(
        neighbours == np.repeat(part.words.astype(np.uint32), sizes)
    )
    neighbour_counts[
        starts[np.cumsum(sizes).searchsorted(self_bigrams, "right")] + width - 1
    ] = n[self_bigrams]
    return neighbour_counts.reshape(-1, width)[1:]


def _select_best_classes(
    classes: np.ndarray, neighbour_counts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the best class for each word. Words without neighbours keep their current class."""
    (after, before), repeats = (
        np.hsplit(neighbour_counts[:, :-1], 2),
        neighbour_counts[:, -1],
    )
    has_neighbours = neighbour_counts.sum(axis=1) > 0
    for side_counts in (after, before):
        side_counts[np.arange(len(classes)), classes] -= repeats
    return np.where(
        has_neighbours,
        gains_by_class(counts, classes, after, before, repeats).argmax(axis=1),
        classes,
    )


def _build_class_batch(block: int, classes: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [block], "classes": [classes.astype(np.int16)]})


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + added) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
