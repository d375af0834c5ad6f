"""Documents that contain benchmark items, word for word or with a few edits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import bytes_of, map_arrow, pieces, read_table

Q = 8
# Pairs of equal q-grams of a text and an item that are counted at a time.
MOST_PAIRS = 1 << 21
BLOCK_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 24
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def plain(text: bytes) -> bytes:
    """Lower-case ASCII letters, no ASCII punctuation, single spaces; other bytes stay."""
    return b" ".join(text.translate(LOWER, PUNCTUATION).split())


def qgrams(text: np.ndarray) -> np.ndarray:
    """Every eight neighbouring bytes as one number."""
    grams = text.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width) if len(grams) > width else grams[:0]
    return grams


def edits_allowed(length: int, share: float) -> int:
    """``share`` of the length, or fewer where q-grams could not tell a match with so many edits from none."""
    return min(int(length * share), (length - Q) // Q)


def alignment_edits(item: bytes, text: bytes, first: int, width: int) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    Only alignments whose diagonal (text position less item position) lies within
    ``width`` from ``first`` are considered, so a row of the table has ``width`` cells.
    """
    far = len(item) + width
    at = np.arange(width)
    padded = np.full(len(item) + width + 1, -1, np.int16)
    start, stop = max(0, first), min(len(text), first + len(padded))
    padded[start - first:stop - first] = np.frombuffer(text[start:stop], np.uint8)
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        step = row + (padded[i:i + width] != letter)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        row = np.minimum.accumulate(step - at) + at
    best = int(row.argmin())
    return (int(row[best]), first + best + len(item)) if width else (far, 0)


class ItemIndex:
    """The q-grams of a block of benchmark items, of bounded size."""

    def __init__(self, items: list[tuple[int, bytes]], share: float):
        self.items = items
        self.edits = np.array([edits_allowed(len(t), share) for _, t in items])
        self.needed = np.array([len(t) - Q + 1 - Q * e for (_, t), e in zip(items, self.edits)])
        grams = [qgrams(np.frombuffer(t, np.uint8)) for _, t in items]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.longest = max(len(t) for _, t in items)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self._slot(flat)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * MIX) >> np.uint64(64 - FILTER_BITS)

    def hits(self, text: np.ndarray) -> np.ndarray:
        """Positions of the text whose q-gram some item has."""
        grams = qgrams(text)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        found = np.searchsorted(self.grams, grams[at])
        return at[self.grams[np.minimum(found, len(self.grams) - 1)] == grams[at]]

    def candidates(self, joined: bytes, ends: np.ndarray, share: float) -> list[int]:
        """The texts in which as many hits as any match needs lie within the length of the longest one."""
        at, fewest = self.hits(np.frombuffer(joined, np.uint8)), int(self.needed.min())
        near = np.zeros(len(at), bool)
        reach = int(self.longest * (1 + share)) + 1
        if len(at) >= fewest:
            near[:len(at) - fewest + 1] = at[fewest - 1:] - at[:len(at) - fewest + 1] <= reach
        return np.unique(np.searchsorted(ends, at[near], "right")).tolist()

    def matches(self, text: bytes, at: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item id, edits, end)`` of the best match of each item that the text contains, from its hits ``at``.

        An item with n q-grams that occurs with e edits shares at least n - q * e q-grams
        with the text, all on diagonals at most e apart.  Hits are counted per item in
        overlapping bands of diagonals; bands with enough of them are aligned.
        """
        grams = qgrams(np.frombuffer(text, np.uint8))[at]
        spread = len(text) + 2 * self.longest + 2
        best: dict[int, tuple[int, int]] = {}
        # In a text that repeats itself, most stretches have been aligned before.
        aligned: dict[tuple[int, int, bytes], tuple[int, int]] = {}
        for key in self._full_bands(grams, at, spread):
            which, band = key // spread, key % spread - 1
            edits = int(self.edits[which])
            number, wanted = self.items[which]
            if best.get(number, (1, 0))[0] == 0:
                continue  # no later band has an earlier match without edits
            low = band * (edits + 1) - self.longest
            found = text.find(wanted, max(0, low), max(0, low + 2 * edits + 2 + len(wanted)))
            if found >= 0:
                result = 0, found + len(wanted)
            else:
                first, width = low - edits, 4 * edits + 2
                stretch = which, min(0, first), text[max(0, first):max(0, first + len(wanted) + width + 1)]
                if stretch not in aligned:
                    fewest, end = alignment_edits(wanted, text, first, width)
                    aligned[stretch] = fewest, end - first
                result = aligned[stretch][0], aligned[stretch][1] + first
            if result[0] <= edits and result < best.get(number, (edits + 1, 0)):
                best[number] = result
        return [(number, *result) for number, result in best.items()]

    def _full_bands(self, grams: np.ndarray, at: np.ndarray, spread: int) -> list[int]:
        """``item * spread + band + 1`` of the bands that hold as many hits as the item needs."""
        first, last = np.searchsorted(self.grams, grams, "left"), np.searchsorted(self.grams, grams, "right")
        times = last - first
        if times.sum() <= MOST_PAIRS:
            entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            item = self.item[entry]
            band = (np.repeat(at, times) - self.offset[entry] + self.longest) // (self.edits[item] + 1)
            keys, counts = np.unique(np.concatenate([item, item]) * spread + np.concatenate([band, band - 1]) + 1, return_counts=True)
            return keys[counts >= self.needed[keys // spread]].tolist()
        # Text and items repeat themselves.  Each item's hits are counted a part at a time, so
        # memory grows with the number of bands and not with that of the pairs.
        found = []
        for which in np.unique(np.concatenate([self.item[a:b] for a, b in set(zip(first.tolist(), last.tolist()))])).tolist():
            own = np.flatnonzero(self.item == which)
            low, high = np.searchsorted(self.grams[own], grams, "left"), np.searchsorted(self.grams[own], grams, "right")
            width, offsets = int(self.edits[which]) + 1, self.offset[own]
            counts = np.zeros(spread // width + 2, np.int64)
            ends = np.cumsum(high - low)
            start = 0
            while start < len(at):
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + MOST_PAIRS, "right")))
                n = (high - low)[start:stop]
                entry = np.repeat(low[start:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
                counts += np.bincount((np.repeat(at[start:stop], n) - offsets[entry] + self.longest) // width, minlength=len(counts))
                start = stop
            both = counts + np.append(counts[1:], 0)
            # A band reaches over two widths of diagonals; the first one begins before them all.
            bands = np.flatnonzero(both >= self.needed[which])
            found += (which * spread + bands + 1).tolist()
            if counts[0] >= self.needed[which]:
                found.append(which * spread)
        return found


def _blocks(benchmark: DataFrame, id_column: str, text_column: str):
    """The distinct items in blocks of about 4 MB, whatever the size of the benchmark."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).dropna().distinct()
    for number, text in rows.toLocalIterator():
        text = plain(text.encode("utf-8", "replace"))
        if not text:
            continue
        block.append((number, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.08, id_column: str = "doc_id",
                 text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """``doc_id, item_id, edits, end``: every benchmark item that a document contains.

    Letter case, punctuation and white space don't count.  An item is contained if edits
    to at most ``share`` of its characters turn it into a part of the document; ``end``
    is where that part ends in the text's plain form (:func:`plain`), in bytes.  Items
    with fewer than 16 plain bytes are found as whole words and without edits; null texts and
    items without a letter or digit are ignored.
    Rows with the same id give rows each.  The benchmark is searched for in blocks of
    4 MB, each of them in one pass over the documents.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    schema = "doc_id long, item_id long, edits int, end long"
    result = None
    for items in _blocks(benchmark, item_column, "text"):
        found = map_arrow(rows, _search(items, share), schema)
        result = found if result is None else result.union(found)
    return docs.sparkSession.createDataFrame([], schema) if result is None else result


def _search(items: list[tuple[int, bytes]], share: float):
    long = [item for item in items if len(item[1]) >= 2 * Q]
    short = [item for item in items if len(item[1]) < 2 * Q]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(long, share) if long else None
        for batch in pieces(batches, 1):
            texts = [plain(t) for t in bytes_of(batch.column(1))]
            ends = np.cumsum([len(t) + 1 for t in texts])
            joined = b"\n".join(texts)
            numbers = batch.column(0).to_pylist()
            found = [(numbers[row], *match) for row, *match in whole_words(short, joined, ends)]
            if index:
                found += [(numbers[row], *match) for row in index.candidates(joined, ends, share)
                          for match in index.matches(texts[row], index.hits(np.frombuffer(texts[row], np.uint8)))]
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                                             ["doc_id", "item_id", "edits", "end"])

    return run


def whole_words(items: list[tuple[int, bytes]], joined: bytes, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(row, item id, 0, end)`` of the first place where each text has an item as whole words; each text ends with a line."""
    for number, item in items:
        at = joined.find(item)
        while at >= 0:
            stop = at + len(item)
            if joined[at - 1:at] in (b"", b" ", b"\n") and joined[stop:stop + 1] in (b"", b" ", b"\n"):
                row = int(np.searchsorted(ends, at, "right"))
                yield row, number, 0, stop - (int(ends[row - 1]) if row else 0)
                stop = int(ends[row])
            at = joined.find(item, stop)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
