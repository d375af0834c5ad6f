"""Toxicity scores learned from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import Memo, lists, map_arrow, pieces, read_table, texts_of
from tillstream.llm.language import fold

BUCKETS = 1 << 20
WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> tuple[int, ...]:
    """Buckets of a lower-case word and, for a longer one, of its beginning."""
    own = zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS
    return (own, zlib.crc32(word[:5].encode("utf-8", "replace") + b"-") % BUCKETS) if len(word) > 5 else (own,)


class ToxicityModel:
    """A linear classifier over the presence of words and word beginnings."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        self.weights, self.bias = dict(zip(buckets.tolist(), weights.tolist())), bias

    def scorer(self):
        known = Memo(lambda word: tuple(b for b in _features(word) if b in self.weights))

        def score(text: str) -> float:
            found = {b for word in set(WORD.findall(text.lower())) for b in known[word]}
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[b] for b in found), -30, 30))))

        return score


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
        decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk with the logistic loss.

    The risk of taking negatives for positives is estimated from the unlabelled rows less
    the share ``prior`` that positives have in them.  That estimate can't truly be below
    zero; where it is, the classifier has overfitted, and the step goes back up instead.
    """
    theta = np.zeros(positive.shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = positive @ theta[:-1] + theta[-1], unlabelled @ theta[:-1] + theta[-1]
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        on_u, on_p = sigmoid(u) / len(u), prior * sigmoid(p) / len(p)
        if negative < 0:
            on_u, on_p = -on_u, -on_p
        else:
            on_p = on_p + prior * sigmoid(-p) / len(p)
        slope = np.append(on_u @ unlabelled - on_p @ positive, on_u.sum() - on_p.sum())
        slope[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _presence(rows: DataFrame) -> list[np.ndarray]:
    """The feature buckets of every text; the caller bounds the number of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(_features)
        for batch in pieces(batches, 0):
            found = [{b for w in set(WORD.findall(t.lower())) for b in known[w]} for t in texts_of(batch.column(0))]
            flat = np.fromiter((b for x in found for b in x), np.int32)
            yield pa.RecordBatch.from_arrays([lists([len(x) for x in found], pa.array(flat))], ["buckets"])

    table = map_arrow(rows, run, "buckets array<int>").toArrow()
    return [x.values.to_numpy() for x in table.column("buckets")]


def learn(docs: DataFrame, labels: DataFrame, sample: int = 4000, features: int = 512, id_column: str = "doc_id",
          text_column: str = "text") -> ToxicityModel:
    """Train on about ``sample`` confirmed toxic texts and three times as many of all texts, chosen by a hash of the id.

    ``labels`` has the id and ``toxic``; the share of toxic rows in it is the class prior.
    Up to ``features`` that clearly tell the two samples apart are kept.  Without a single
    toxic text, every text later scores near zero.
    """
    total, toxic = labels.where("toxic IS NOT NULL").agg(F.count("*"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    chosen = lambda n, of: F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(1_000_000 * min(1, n / max(1, of)))
    confirmed = labels.where(F.col("toxic") == 1).where(chosen(sample, toxic)).select(id_column).distinct()
    text = F.col(text_column).cast("string").alias("text")
    positive = _presence(docs.join(F.broadcast(confirmed), id_column, "left_semi").select(text)) if toxic else []
    if not positive:
        return ToxicityModel(np.array([], int), np.array([]), -10.0)
    unlabelled = _presence(docs.where(chosen(3 * sample, docs.count())).select(text)) or positive
    share = [np.bincount(np.concatenate(x), minlength=BUCKETS) / len(x) for x in (positive, unlabelled)]
    spread = np.sqrt(np.maximum(share[1], 1 / len(unlabelled)) * (1 / len(positive) + 1 / len(unlabelled)))
    contrast = np.abs(share[0] - share[1]) / spread
    kept = np.sort(np.argsort(-contrast, kind="stable")[:min(features, int((contrast >= 5).sum()))])
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((len(rows), len(kept)), np.float32)
        for i, buckets in enumerate(rows):
            at = place[buckets]
            table[i, at[at >= 0]] = 1
        return table

    weights, bias = fit(matrix(positive), matrix(unlabelled), toxic / total)
    return ToxicityModel(kept, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is more toxic) beside the id column, one row per input row.

    A null text scores as the empty text; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in pieces(batches, 1):
            found = pa.array([scorer(t) for t in texts_of(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [id_column, "score"])

    rows = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    return map_arrow(rows, run, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, score double")


def document_toxicity(spark, folder: str) -> DataFrame:
    """The toxicity of every document; labels of a fifth of the ids are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn(docs.where(fold("doc_id", 5) != 0), labels.where(fold("doc_id", 5) != 0))
    return score(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
