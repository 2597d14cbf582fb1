"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Because the threshold does not depend on the document, the fingerprint of a
union is the union of fingerprints, and the share of a short text that a very
long one holds can be read from the two.  A text with few hashes below the
threshold also keeps its smallest ones above it, so short texts compare as well.

All functions take and return columns.  A fingerprint is a string of 16
hexadecimal digits for each hash, in ascending (signed) order; ``sketch`` and
``decoded`` give it as an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import computed_once

SHINGLE_WORDS = 5
#: Kept share of the hash range, as a power of two, and the fewest hashes kept of a text that has so many.
FRACTION_BITS = 3
LEAST = 32
_LIMIT = -(1 << 63) + (1 << (64 - FRACTION_BITS)) - 1
_ALL = (1 << 63) - 1


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def shingle_hashes(parts: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash of every run of ``size`` words; fewer words are one shingle, none are none."""
    runs = F.transform(F.sequence(F.lit(0), F.size(parts) - size), lambda i: F.xxhash64(*[parts[i + k] for k in range(size)]))
    none = F.array().cast("array<bigint>")
    return F.when(F.size(parts) >= size, runs).when(F.size(parts) > 0, F.array(F.xxhash64(parts))).otherwise(none)


def smallest(hashes: Column) -> Column:
    """The hashes of a fingerprint among distinct ``hashes``."""
    low = F.filter(hashes, lambda h: h <= _LIMIT)
    return F.when(F.size(low) >= LEAST, F.sort_array(low)).otherwise(F.slice(F.sort_array(hashes), 1, LEAST))


def encoded(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def decoded(fingerprint: Column) -> Column:
    """The hashes of a fingerprint string."""
    n = (F.length(fingerprint) / 16).cast("int")
    digit = lambda i: F.conv(F.substring(fingerprint, i * 16 + 1, F.lit(16)), 16, -10).cast("bigint")
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), digit)).otherwise(F.array().cast("array<bigint>"))


def merged(left: Column, right: Column) -> Column:
    """The sketch of two texts' shingles together, from the sketches of each."""
    return smallest(F.array_union(left, right))


def _complete_to(sketch: Column) -> Column:
    """Up to which hash a sketch holds all of its text's hashes."""
    last = F.element_at(sketch, -1)
    return F.when(F.size(sketch) < LEAST, F.lit(_ALL)).otherwise(F.greatest(last, F.lit(_LIMIT)))


def overlap(left: Column, right: Column) -> Column:
    """Numbers of hashes ``both``, ``left`` and ``right``, where both sketches are complete."""
    to = F.least(_complete_to(left), _complete_to(right))
    within = lambda s: F.size(F.filter(s, lambda h: h <= to))
    both = F.size(F.filter(F.array_intersect(left, right), lambda h: h <= to))
    return F.struct(both.alias("both"), within(left).alias("left"), within(right).alias("right"))


def likeness(counts: Column) -> Column:
    """Estimated share of common shingles in all shingles of two texts; 1 for two texts without words."""
    every = counts["left"] + counts["right"] - counts["both"]
    return F.when(every > 0, counts["both"] / every).otherwise(1.0)


def containment(counts: Column) -> Column:
    """Estimated share of the left text's shingles that the right one has; null if none can be compared."""
    return F.when(counts["left"] > 0, counts["both"] / counts["left"])


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the sketch of column ``text`` as column ``name``; a null text counts as empty.

    Each step is a projection of its own, so no array is computed twice.
    """
    step = docs.withColumn(name, computed_once(words(F.coalesce(F.col(text), F.lit("")))))
    step = step.withColumn(name, computed_once(F.array_distinct(shingle_hashes(F.col(name)))))
    return step.withColumn(name, computed_once(smallest(F.col(name))))


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, and how alike the documents and their neighbours are.

    ``texts`` has doc_id, text, edited (the edited text) and following (the
    sketch of the next document), beside ``sketch``, the text's own.
    """
    both = with_sketch(texts, "edited", "edited_sketch")
    both = both.withColumn("to_edited", overlap(F.col("sketch"), F.col("edited_sketch")))
    both = both.withColumn("to_next", overlap(F.col("sketch"), F.col("following")))
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        encoded(F.col("sketch")).alias("fingerprint"), encoded(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("to_edited")).alias("near_edited"), likeness(F.col("to_next")).alias("near_next"),
        containment(F.col("to_edited")).alias("held_by_edited"), containment(F.col("to_next")).alias("held_by_next"),
    )
