"""Language of texts that may mix languages."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import Memo, lists, map_arrow, pieces, read_table, texts_of

# First code point of each block of letters, in order, and its script.
SCRIPTS = [(0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "other Indic"), (0x0E00, "Thai"), (0x0E80, "other"),
           (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
           (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
           (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other")]
SCRIPT_STARTS = [start for start, _ in SCRIPTS]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
BUCKETS = 1 << 16
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"


def script_of(letter: str) -> int:
    return SCRIPT_NAMES.index(SCRIPTS[max(0, bisect_right(SCRIPT_STARTS, ord(letter)) - 1)][1])


def trigram_bucket(trigram: str) -> int:
    return zlib.crc32(trigram.encode("utf-8", "replace")) % BUCKETS


def grams(words: list[str], bucket: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character trigrams of all words with their borders, and how many each word has."""
    marked = [f"^{word.lower()}$" for word in words]
    counts = np.array([len(m) - 2 for m in marked])
    flat = [bucket[m[i:i + 3]] for m in marked for i in range(len(m) - 2)]
    return np.array(flat, np.int64), counts


class LanguageModel:
    """Log probabilities of trigrams per language, and the scripts each language is written in."""

    def __init__(self, counts: dict[tuple[str, int], int], switching_penalty: float = 12.0, smoothing: float = 0.5):
        self.languages = sorted({lang for lang, _ in counts})
        self.switching_penalty = switching_penalty
        table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(self.languages)))
        for (lang, bucket), n in counts.items():
            table[bucket, self.languages.index(lang)] = n
        letters, scripts = table[:BUCKETS], table[BUCKETS:]
        self.log = np.log((letters + smoothing) / (letters.sum(axis=0) + smoothing * BUCKETS)).astype(np.float32)
        self.written = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0))
        self.prior = scripts.sum(axis=0)

    def scores(self, words: list[str], bucket: Memo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much less likely each word is in each language than in the likeliest one, the log probability in
        that one, and the number of trigrams.

        Only languages written in the word's script are candidates; where there is none,
        the word says nothing and has no trigrams.
        """
        flat, counts = grams(words, bucket)
        likely = np.add.reduceat(self.log[flat], np.cumsum(counts) - counts, axis=0)
        candidates = self.written[[script_of(word[0]) for word in words]]
        likely = np.where(candidates, likely, -1e4)
        known, top = candidates.any(axis=1), likely.max(axis=1)
        return (np.where(known[:, None], likely - top[:, None], 0), np.where(known, top, 0), np.where(known, counts, 0))


def learn(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Count trigrams over all given texts with a language; rows with a null in either column teach nothing."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Memo(trigram_bucket)
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
        for batch in pieces(batches, 1, 4 << 20):
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[lang].update(WORD.findall(text))
            for lang, counted in words.items():
                if counted:
                    times = np.fromiter(counted.values(), np.int64)
                    flat, sizes = grams(list(counted), bucket)
                    scripts = [BUCKETS + script_of(word[0]) for word in counted]
                    np.add.at(found[lang], flat, np.repeat(times, sizes))
                    np.add.at(found[lang], scripts, times)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(counts[at])], ["lang", "bucket", "n"])

    rows = labelled.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text")).dropna()
    counts = map_arrow(rows, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n"))
    return LanguageModel({(lang, bucket): n for lang, bucket, n in counts.collect()})


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the likeliest path through each text (Viterbi), for all texts at once.

    ``scores`` has a row per word, text after text; ``lengths`` has the words of each text.
    """
    labels = np.zeros(len(scores), np.uint8 if scores.shape[1] < 256 else np.uint16)
    if not len(scores):
        return labels
    order = np.argsort(-lengths, kind="stable")
    sizes, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    going = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    switched, source = np.zeros(scores.shape, bool), np.zeros_like(labels)
    for step, n in enumerate(going):
        rows, now = starts[:n] + step, total[:n]
        source[rows] = now.argmax(axis=1)
        change = now.max(axis=1, keepdims=True) - penalty
        switched[rows] = now < change
        now = np.maximum(now, change) + scores[rows]
        total[:n] = now - now.max(axis=1, keepdims=True)
    at = total.argmax(axis=1)
    for step in range(len(going) - 1, -1, -1):
        n = going[step]
        rows = starts[:n] + step
        labels[rows] = at[:n]
        at[:n] = np.where(switched[rows, at[:n]], source[rows], at[:n])
    return labels


class _Scores(dict):
    """The number of each word seen, and a table of the words' scores under that number."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.bucket = model, Memo(trigram_bucket)
        self.table = np.zeros((0, len(model.languages)), np.float32)
        self.top, self.trigrams = np.zeros(0, np.float32), np.zeros(0, np.int32)

    def add(self, words: set[str]) -> None:
        new = [word for word in words if word not in self]
        if new:
            self.update(zip(new, range(len(self), len(self) + len(new))))
            scores, top, trigrams = self.model.scores(new, self.bucket)
            self.table = np.concatenate([self.table, scores.astype(np.float32)])
            self.top = np.concatenate([self.top, top.astype(np.float32)])
            self.trigrams = np.concatenate([self.trigrams, trigrams.astype(np.int32)])


def _spans(text: str, labels: np.ndarray, languages: list[str]) -> list[tuple[int, int, str]]:
    found: list[tuple[int, int, str]] = []
    for word, label in zip(WORD.finditer(text), labels.tolist()):
        lang = languages[label]
        if found and found[-1][2] == lang:
            found[-1] = (found[-1][0], word.end(), lang)
        else:
            found.append((word.start(), word.end(), lang))
    return found


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``lang_pred, score, known, likelihood, spans`` beside the id column, one row per input row.

    Every word is scored in the candidate languages of its script, and a switching penalty
    keeps a span of text in one language unless several words speak against it.
    ``lang_pred`` is the language with the most letters, the first by name on a tie, and
    ``score`` its share of them.  ``spans`` holds the start, end and language of each span
    in code points.  A null text and one without letters are ``und`` with score 0 and no
    spans; so is every text if the model knows no language.

    ``score`` only compares the known languages.  Whether the text is in one of them at all
    show ``known``, the share of letters in a script that a language is written in, and
    ``likelihood``, the mean log probability of these words' trigrams in the languages found.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, index = model.languages, _Scores(model)
        for batch in pieces(batches, 1, 4 << 20):
            if len(index) > 150_000:
                index = _Scores(model)
            texts = texts_of(batch.column(1))
            words = [WORD.findall(t) if languages else [] for t in texts]
            lengths = np.array([len(w) for w in words])
            flat = [w for ws in words for w in ws]
            index.add(set(flat))
            at = np.fromiter(map(index.__getitem__, flat), np.int64, len(flat))
            letters = np.fromiter(map(len, flat), np.int64, len(flat))
            labels = best_path(index.table[at], lengths, model.switching_penalty)
            ends = np.cumsum(lengths)
            sums = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)])[np.concatenate([[0], ends])])
            trigrams = index.trigrams[at]
            known = sums(letters * (trigrams > 0)) / np.maximum(1, sums(letters))
            likelihood = sums(index.top[at] + index.table[at, labels]) / np.maximum(1, sums(trigrams))
            names, scores, spans = [], [], []
            for text, start, end in zip(texts, ends - lengths, ends):
                if start == end:
                    names.append(UNKNOWN), scores.append(0.0), spans.append([])
                    continue
                own = labels[start:end]
                share = np.bincount(own, letters[start:end], len(languages))
                best = int(share.argmax())
                names.append(languages[best]), scores.append(float(share[best] / share.sum()))
                if share[best] == share.sum():
                    first, last = WORD.search(text), text.rindex(words[len(names) - 1][-1])
                    spans.append([(first.start(), last + len(words[len(names) - 1][-1]), languages[best])])
                else:
                    spans.append(_spans(text, own, languages))
            flat = [x for s in spans for x in s]
            struct = pa.StructArray.from_arrays(
                [pa.array([x[0] for x in flat], pa.int32()), pa.array([x[1] for x in flat], pa.int32()),
                 pa.array([x[2] for x in flat], pa.string())], ["start", "end", "lang"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(known), pa.array(likelihood), lists([len(s) for s in spans], struct)],
                [id_column, "lang_pred", "score", "known", "likelihood", "spans"])

    rows = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return map_arrow(rows, run, f"`{id_column}` {kind}, lang_pred string, score double, known double, likelihood double, "
                                "spans array<struct<start:int,end:int,lang:string>>")


def fold(id_column: str, folds: int) -> F.Column:
    """A number below ``folds`` that the id alone decides."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones and held out on the rest."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(fold("doc_id", 3) != 1))
    return identify(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
