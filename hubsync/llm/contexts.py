"""Word contexts (left and right neighbours), stored in size-bounded rows with class lookups.

Word ``slot * n_blocks + block`` belongs to ``block``. A row holds the neighbours on both sides of
a block's words. A block skewed by frequent words is split into several rows, called parts.

Class assignments are also a table, with one row per block. They are broadcast for vocabularies of
up to ``MAX_BROADCAST_WORDS`` words. Above that, each part is joined to only the classes it needs.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hubsync.llm.bigrams import (
    BIGRAM_CHUNK_SCHEMA,
    downcast_unsigned,
    pack_bigram_chunks,
    unpacked,
)
from hubsync.operators.grouping import stack, aggregate_by
from hubsync.session import stage, stage_and_release_shuffle

# Target number of bigrams per block on each side. Also bounds a block's words times classes.
BLOCK_SIZE = 2**18
# The broadcast takes one byte per word, or two with more than 256 classes.
MAX_BROADCAST_WORDS = 2**25

SIDES = ("after", "before")

_PART_KEYS = ["block", "part"]
_CLASS_BITS = 16
_BLOCKS_PER_TASK = 64


class ContextPart(NamedTuple):
    """A deserialized row. Each side holds per-word neighbour counts, neighbour ids and frequencies."""

    block: int
    is_whole: bool
    words: np.ndarray
    sides: list[list[np.ndarray]]
    class_of: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContextTable:
    """Table of word contexts. Call ``with_classes`` before reading it with ``map_parts``."""

    rows: DataFrame
    n_words: int
    n_blocks: int
    n_tasks: int
    has_large_blocks: bool
    shared: Broadcast | None = None

    @classmethod
    def of(cls, bigrams: DataFrame, n_words: int, n_classes: int) -> ContextTable:
        """Partition the chunks from ``count_bigrams`` by block, with at least one row per block."""
        n_bigrams = aggregate_by(bigrams, [], "coalesce(sum(size), 0)").first()[0]
        n_blocks = min(max(n_bigrams, n_words * n_classes) // BLOCK_SIZE + 1, n_words)
        # The rows are read dozens of times, so limit task overhead while keeping every core busy.
        n_cores = bigrams.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_blocks // _BLOCKS_PER_TASK, n_cores)
        sizes = bigrams.drop("n").mapInArrow(
            partial(_compute_block_sizes, n_blocks), "key long, size long"
        )
        part_counts = aggregate_by(
            sizes, ["key"], f"sum(size) DIV {2 * BLOCK_SIZE} AS parts"
        )
        large_blocks = stage(
            part_counts.filter("parts > 1").coalesce(n_tasks), "large-blocks"
        )

        schema = f"{BIGRAM_CHUNK_SCHEMA}, side long, bundle long"
        partitioned = bigrams.mapInArrow(partial(_partition_bigrams, n_blocks), schema)
        placeholders = bigrams.sparkSession.range(n_blocks).toDF("key")
        chunks = stack([partitioned, placeholders]).join(large_blocks, "key", "left")
        keyed_chunks = chunks.selectExpr(
            "*", "key AS block", "coalesce(bundle % parts, 0) AS part"
        )
        rows = keyed_chunks.groupBy(*_PART_KEYS).applyInArrow(
            lambda table: _pack_part(n_words, n_blocks, table),
            "block long, part long, is_whole boolean, after binary, before binary",
        )
        staged = stage_and_release_shuffle(
            rows.coalesce(max(n_blocks, n_cores)), "contexts"
        )
        return cls(
            staged.coalesce(n_tasks),
            n_words,
            n_blocks,
            n_tasks,
            not large_blocks.isEmpty(),
        )

    def dealt_in_turn(self, n_classes: int) -> DataFrame:
        """Return a class table that assigns words to classes round-robin."""
        words_expr = f"sequence(id, {self.n_words - 1}, {self.n_blocks})"
        return self.rows.sparkSession.range(self.n_blocks).selectExpr(
            "id AS block",
            f"transform({words_expr}, word -> smallint(word % {n_classes})) AS classes",
        )

    def by_word(self, classes: DataFrame) -> DataFrame:
        """Explode a class table into one row per ``word`` with its ``class``."""
        slots = classes.selectExpr("block", "posexplode(classes) AS (slot, class)")
        return slots.selectExpr(
            f"int(bigint(slot) * {self.n_blocks} + block) AS word", "class"
        )

    def with_classes(self, classes: DataFrame) -> ContextTable:
        """Return a copy with class assignments attached from a table of ``block`` and ``classes``."""
        if self.n_words <= MAX_BROADCAST_WORDS:
            word_classes = np.zeros(self.n_words, np.int16)
            for block, block_classes in zip(*classes.toArrow().columns):
                word_classes[block.as_py() :: self.n_blocks] = block_classes.values
            return replace(
                self,
                shared=classes.sparkSession.sparkContext.broadcast(
                    downcast_unsigned(word_classes)
                ),
            )
        list_words = partial(_list_words, self.n_words, self.n_blocks)
        part_words = self.rows.mapInArrow(
            list_words, "block long, part long, word long"
        )
        entry_expr = f"shiftleft(bigint(word), {_CLASS_BITS}) | class"
        joined = part_words.join(self.by_word(classes).hint("merge"), "word")
        lookups = aggregate_by(
            joined, _PART_KEYS, f"sort_array(collect_list({entry_expr})) AS known"
        )
        return replace(self, rows=self.rows.join(lookups.hint("merge"), _PART_KEYS))

    def release(self) -> None:
        """Destroy the class broadcast. No later job may depend on it."""
        if self.shared:
            self.shared.destroy()

    def map_parts(
        self,
        func: Callable[[Iterator[ContextPart]], Iterator[pa.RecordBatch]],
        schema: str,
        sides: Sequence[str] = SIDES,
    ) -> DataFrame:
        """Apply ``func`` to the parts in each partition, reading only the given ``sides``."""
        read_parts = partial(_read_parts, self.n_words, self.n_blocks, self.shared)
        rows = self.rows.drop(*(side for side in SIDES if side not in sides))
        return rows.mapInArrow(lambda batches: func(read_parts(batches)), schema)


def _compute_block_sizes(
    n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(n_blocks, np.int64)
    for chunk in _rows(batches):
        for name in ("first", "second"):
            np.add.at(
                sizes, np.frombuffer(chunk[name].as_buffer(), "<i4") % n_blocks, 1
            )
    yield pa.record_batch({"key": np.flatnonzero(sizes), "size": sizes[sizes > 0]})


def _partition_bigrams(
    n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        first, second, n = unpacked(chunk)
        for side, (words, neighbours) in enumerate(((first, second), (second, first))):
            slots, blocks = np.divmod(words, n_blocks)
            packed = pack_bigram_chunks(blocks, slots, neighbours, n)
            packed = packed.append_column("side", pa.repeat(side, len(packed)))
            yield packed.append_column(
                "bundle", pa.repeat(chunk["key"][0], len(packed))
            )


def _pack_part(n_words: int, n_blocks: int, chunks: pa.Table) -> pa.Table:
    """Serialize a part into one row, downcasting each field because every step rereads it."""
    (batch,) = chunks.combine_chunks().to_batches()
    row = {name: batch[name][:1] for name in _PART_KEYS} | {
        "is_whole": batch["parts"][:1].is_null()
    }
    n_slots = len(range(batch["block"][0].as_py(), n_words, n_blocks))
    for side_index, side in enumerate(SIDES):
        slots, neighbours, n = unpacked(
            batch.filter(pc.equal(batch["side"], side_index))
        )
        order = np.argsort(downcast_unsigned(slots), kind="stable")
        buffer = io.BytesIO()
        for field in (
            np.bincount(slots, minlength=n_slots),
            neighbours[order],
            n[order],
        ):
            np.save(buffer, downcast_unsigned(field))
        row[side] = [buffer.getvalue()]
    return pa.table(row)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        yield from (dict(zip(batch.column_names, row)) for row in zip(*batch.columns))


def _unpack_sides(row: dict[str, pa.Scalar]) -> list[list[np.ndarray]]:
    buffers = (io.BytesIO(row[side].as_py()) for side in SIDES if side in row)
    return [[np.load(buffer) for _ in range(3)] for buffer in buffers]


def _list_words(
    n_words: int, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        block_words = np.arange(row["block"].as_py(), n_words, n_blocks)
        words = np.unique(
            np.concatenate(
                [block_words, *(neighbours for _, neighbours, _ in _unpack_sides(row))]
            )
        )
        key_columns = {name: pa.repeat(row[name], len(words)) for name in _PART_KEYS}
        yield pa.record_batch(key_columns | {"word": words})


def _read_parts(
    n_words: int,
    n_blocks: int,
    shared: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ContextPart]:
    for row in _rows(batches):
        block = row["block"].as_py()
        is_whole = row["is_whole"].as_py()
        class_of = (
            shared.value.take if shared else partial(_look_up_classes, row["known"])
        )
        yield ContextPart(
            block,
            is_whole,
            np.arange(block, n_words, n_blocks),
            _unpack_sides(row),
            class_of,
        )


def _look_up_classes(entries: pa.ListScalar, words: np.ndarray) -> np.ndarray:
    lookup = entries.values.to_numpy()
    return (
        lookup[lookup.searchsorted(words.astype(np.int64) << _CLASS_BITS)]
        & 2**_CLASS_BITS - 1
    )
