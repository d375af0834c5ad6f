"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import bytes_of, map_arrow, pieces, read_table, stored
from tillstream.llm.components import component_labels
from tillstream.session import default_parallelism

SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8", count)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text counts as one without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            found = [fingerprint(t, shingle_words) for t in bytes_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return map_arrow(rows, run, "doc_id long, fingerprint long")


def _segment_counts(bits: F.Column) -> F.Column:
    """The number of set bits in each 4-bit segment, held in the same four bits."""
    lowest = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(lowest) for i in range(1, 4)), bits.bitwiseAND(lowest))


def _near_cells(counts: F.Column) -> F.Column:
    """The grid cells within Manhattan distance 1 of a vector of segment counts."""
    cells = [counts]
    for i in range(16):
        one, count = F.lit(1 << (4 * i)), F.shiftrightunsigned(counts, 4 * i).bitwiseAND(F.lit(15))
        cells += [F.when(count < 4, counts + one), F.when(count > 0, counts - one)]
    return F.array_compact(F.array(*cells))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join every two fingerprints differing in at most two bits, directly or through others.

    ``prints`` has one row per distinct ``fingerprint``.

    A fingerprint is embedded as its 16 counts of set bits per 4-bit segment.  The
    Manhattan distance of two such vectors never exceeds the number of differing bits, so
    fingerprints within two bits share a grid cell within distance 1 of both.  Where just
    two of them meet in a cell, their bits are compared.  Where more do, all of them are
    verified at once: two fingerprints differ in at most two bits if and only if some
    64-bit value is within one bit of each.  At most 65 fingerprints share such a value
    and all of them are within two bits of each other, so a group of any size yields
    links in proportion to its members, never all its pairs.

    Fingerprints are spread over all shuffle partitions before each step that multiplies
    them, since their own small size would put them into a few tasks.  Naming the fingerprint as
    the key would not do: Spark leaves out a shuffle by a key that rows are grouped by already.
    """
    tasks = default_parallelism(prints.sparkSession)
    cells = (prints.repartition(tasks).select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
             .select("fingerprint", F.explode(_near_cells(F.col("counts"))).alias("cell")))
    met = cells.groupBy("cell").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"),
                                    F.count("*").alias("n"))
    couples = met.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b")
    crowd = cells.join(met.where("n > 2").select("cell"), "cell", "left_semi").select("fingerprint").distinct()
    crowd = crowd.repartition(tasks)
    flipped = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    groups = (crowd.select("fingerprint", F.explode(flipped).alias("between"))
              .groupBy("between").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
              .select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b"))
    return couples.union(groups).distinct()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in two bits or fewer;
    ``component_id`` is the smallest id that links reach.  Texts without words, null ones
    included, have fingerprint zero and link like any other.  Rows with equal ids stay
    separate rows, a row without an id gets the component of its fingerprint, other
    columns are ignored, and an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = component_labels(close_pairs(distinct))
    grouped = (distinct.join(labels, distinct["fingerprint"] == labels["node"], "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_groups(spark, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest id."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
