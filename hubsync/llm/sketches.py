"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a MinHash
signature it grows with the text, and all sketches sample the same shingles. So the share of one
sketch that lies in another estimates containment however unequal the texts are, and the union of
sketches is the sketch of the texts taken together. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hubsync.llm.corpus import WORD_PATTERN, deduplicate_by_doc_id
from hubsync.operators.grouping import aggregate_by
from hubsync.operators.joins import with_membership_flag

SHINGLE_WORDS = 5
SCALE = 8


def sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """A text's retained ``hashes``, sorted and distinct, and a ``digest`` of all its words.

    Case and the kind of white space don't matter, and a null text is empty. All of a text counts,
    however long. One with fewer words than a shingle is one shingle, and one without has none.
    """

    def of_words(words: Column) -> Column:
        def shingle(start: Column) -> Column:
            hashed = xxhash64(
                *(get(words, start + step) for step in range(shingle_words))
            )
            return shiftrightunsigned(hashed, 1)

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        retained = F.filter(
            transform(starts, shingle), lambda h: h <= (2**63 - 1) // scale
        )
        hashes = when(size(words) > 0, sort_array(array_distinct(retained)))
        return struct(
            xxhash64(words).alias("digest"), hashes.otherwise(array()).alias("hashes")
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    # Going through a one-element array has the words computed once, not once per shingle.
    return transform(array(transform(words, lambda word: xxhash64(word))), of_words)[0]


def merge(first: Column, second: Column) -> Column:
    """The sketch of two texts taken together. Order, grouping and repeats don't matter."""
    return struct(
        least(first["digest"], second["digest"]).alias("digest"),
        sort_array(array_union(first["hashes"], second["hashes"])).alias("hashes"),
    )


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that another has too, from 0 to 1.

    If ``part`` is too short to have retained a hash, it is 1 for the same words and otherwise 0.
    Where the texts are at hand, ``text_containment`` gives the exact share in that case.
    """
    shared = size(array_intersect(part["hashes"], whole["hashes"]))
    same_words = (part["digest"] == whole["digest"]).cast("double")
    return coalesce(try_divide(shared, size(part["hashes"])), same_words)


def text_containment(
    part: Column,
    whole: Column,
    part_text: Column | str,
    whole_text: Column | str,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """The ``containment`` of two sketches, or of all their texts' shingles if ``part`` has no hash.

    Only in that case are the texts read again.
    """
    unscaled = (
        sketch(text, shingle_words, scale=1) for text in (part_text, whole_text)
    )
    has_hashes = size(part["hashes"]) > 0
    return when(has_hashes, containment(part, whole)).otherwise(containment(*unscaled))


def sketch_to_hex(value: Column) -> Column:
    """A sketch as hexadecimal text: 16 digits for the digest and for each hash."""
    numbers = concat(array(value["digest"]), value["hashes"])
    return lower(array_join(transform(numbers, lambda n: lpad(F.hex(n), 16, "0")), ""))


def containment_in_corpus(
    docs: DataFrame,
    corpus: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_hashes`` and its ``containment`` in all texts of ``corpus``.

    The corpus's merged sketch is a table with a row per hash, so it may be of any size. Without a
    retained hash the containment is null. Rows without an id are left out, rows that share one
    count once, other columns are ignored, and no documents give no rows.
    """
    hashes = sketch("text", shingle_words, scale)["hashes"]
    merged = corpus.select(explode(hashes).alias("hash")).distinct()
    own = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        "doc_id", explode_outer(hashes).alias("hash")
    )
    return aggregate_by(
        with_membership_flag(own, merged, ["hash"], "found"),
        ["doc_id"],
        "count(hash) AS n_hashes",
        "try_divide(count_if(found), count(hash)) AS containment",
    )
