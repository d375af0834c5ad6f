"""Ordered folds per key: running totals and the stepwise-rounded total, at any key size.

A running total after every record, and the total that rounds to cents after every
addition, depend on the order of a key's rows.  A window partitioned by key would
put each key in one task, and there are few keys (a handful of categories, one of
which may hold a third of all rows).  Instead the rows are range-partitioned on
(key, order) so that a big key is split over many consecutive partitions, each
sorted; every partition is folded with vectorized numpy; and the state at
partition boundaries is carried across in a small per-partition summary, whose
size is the partition count, not the data size.

Two folds are supported:

``cents``     total = sum of ``floor(100 * x + 0.5)`` / 100, the first row of a key
              unrounded.  Integer cents add associatively, so partition summaries
              compose exactly and one summary pass gives the exact carries.
``stepwise``  total = ``floor(100 * (total + x) + 0.5) / 100`` after each row, the
              first row unrounded.  This is not associative for sub-cent amounts,
              so carries are first estimated from cent sums.  An estimate is exact
              when no amount of the partition lies within rounding error of a .5
              tie.  Other partitions are folded from a whole window of starts
              around the estimate at once, and the exact carries are then chained
              through the windows.  A start outside its window moves the later
              windows and costs one more pass, whatever the number of partitions.

The ranged rows are checkpointed to the cluster's checkpoint folder, so every pass
reads the same partitions and a lost executor does not change the split.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.session import checkpoint_root, default_parallelism, ship_package

CENTS = "cents"
STEPWISE = "stepwise"

# Smallest share of the ranged input per partition, from Spark's size estimate: small
# inputs are not split finer than this.
MIN_PARTITION_BYTES = 8 * 1024 * 1024

# Rows verified per vectorized step of the stepwise fold.
_BLOCK = 4096
# Above this many corrections inside one block, the block is folded row by row.
_MAX_CORRECTIONS = 8


# ---------------------------------------------------------------------------
# Folds of one key segment, vectorized.


def fold_stepwise(x: np.ndarray, count: int, total: float) -> tuple[np.ndarray, int, float]:
    """Fold amounts ``x`` in order from state (rows so far, total); return the total
    after every row and the final state.

    Each step is ``floor(100 * (total + x) + 0.5) / 100`` in double arithmetic.  After
    the first step the total is a whole number of cents ``c`` and the step usually
    adds ``cents(x)``; the fold guesses that for a block of rows, recomputes every
    step exactly from the guessed previous totals, and restarts the guess after the
    first row where the exact step differs.  The result is the sequential fold.
    """
    n = len(x)
    out = np.empty(n, dtype=np.float64)
    if n == 0:
        return out, count, total
    i = 0
    if count == 0:
        total = float(x[0])
        out[0] = total
        i = 1
    if i < n:
        c = float(math.floor(100.0 * (total + float(x[i])) + 0.5))
        out[i] = c / 100.0
        i += 1
        steps = np.floor(100.0 * x + 0.5)
        while i < n:
            end = min(n, i + _BLOCK)
            corrections = 0
            while i < end:
                xs = x[i:end]
                guess = c + np.cumsum(steps[i:end])
                prev = np.empty(end - i, dtype=np.float64)
                prev[0] = c
                prev[1:] = guess[:-1]
                exact = np.floor(100.0 * (prev / 100.0 + xs) + 0.5)
                bad = np.flatnonzero(exact != guess)
                if bad.size == 0:
                    out[i:end] = guess / 100.0
                    c = float(guess[-1])
                    i = end
                    break
                k = int(bad[0])
                out[i:i + k] = guess[:k] / 100.0
                c = float(exact[k])
                out[i + k] = c / 100.0
                i += k + 1
                corrections += 1
                if corrections > _MAX_CORRECTIONS:
                    while i < end:
                        c = float(math.floor(100.0 * (c / 100.0 + float(x[i])) + 0.5))
                        out[i] = c / 100.0
                        i += 1
        total = float(out[n - 1])
    return out, count + n, total


def fold_cents(x: np.ndarray, count: int, cents: int, first: float) -> tuple[np.ndarray, int, int, float]:
    """Running cent totals from state (rows so far, cents so far, key's first amount)."""
    n = len(x)
    if n == 0:
        return np.empty(0), count, cents, first
    cx = np.floor(100.0 * x + 0.5).astype(np.int64)
    sums = cents + np.cumsum(cx)
    counts = count + np.arange(1, n + 1)
    if count == 0:
        first = float(x[0])
    out = np.where(counts == 1, first, sums / 100.0)
    return out, count + n, int(sums[-1]), first


# ---------------------------------------------------------------------------
# Segment iteration over a sorted partition.


def _py(v):
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, np.generic):
        return v.item()
    return v


def _key_text(values: Sequence) -> str:
    return json.dumps([_py(v) for v in values])


def _segments(batches: Iterator[pd.DataFrame], keys: Sequence[str]):
    """Yield (batch, runs) per non-empty batch, where runs lists (start, stop, key_text,
    continues_previous) for each run of equal keys; a run cut by a batch boundary
    continues in the next batch."""
    last = None
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        change = np.zeros(n, dtype=bool)
        for k in keys:
            s = pdf[k]
            prev = s.shift()
            same = (s == prev) | (s.isna() & prev.isna())
            change |= ~same.to_numpy(dtype=bool)
        change[0] = False
        starts = [0] + [int(i) for i in np.flatnonzero(change)]
        stops = starts[1:] + [n]
        runs = []
        for a, b in zip(starts, stops):
            kt = _key_text([pdf[k].iloc[a] for k in keys])
            runs.append((a, b, kt, a == 0 and kt == last))
            last = kt
        yield pdf, runs


def _runs(batches: Iterator[pd.DataFrame], keys: Sequence[str]):
    for pdf, runs in _segments(batches, keys):
        for a, b, kt, cont in runs:
            yield pdf, a, b, kt, cont


@dataclass
class _State:
    count: int = 0
    total: float = 0.0  # stepwise total
    cents: int = 0  # cents mode sum
    first: float = 0.0  # cents mode first amount

    def as_list(self):
        return [self.count, self.total, self.cents, self.first]

    @staticmethod
    def of(values) -> "_State":
        return _State(int(values[0]), float(values[1]), int(values[2]), float(values[3]))


def _advance(mode: str, x: np.ndarray, st: _State) -> tuple[np.ndarray, _State]:
    if mode == STEPWISE:
        out, cnt, tot = fold_stepwise(x, st.count, st.total)
        return out, _State(cnt, tot, 0, 0.0)
    out, cnt, cs, first = fold_cents(x, st.count, st.cents, st.first)
    return out, _State(cnt, 0.0, cs, first)


def _value(mode: str, st: _State) -> float:
    if mode == STEPWISE:
        return st.total
    return st.first if st.count == 1 else st.cents / 100.0


_SUMMARY = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("segments", T.LongType()),
    T.StructField("first_key", T.StringType()),
    T.StructField("first_n", T.LongType()),
    T.StructField("first_x", T.DoubleType()),
    T.StructField("first_rest_cents", T.LongType()),
    T.StructField("first_all_cents", T.LongType()),
    T.StructField("first_rest_tie", T.DoubleType()),
    T.StructField("first_rest_abs", T.DoubleType()),
    T.StructField("last_key", T.StringType()),
    T.StructField("last_state", T.StringType()),
])


def _partition_id() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _summarize(keys: Sequence[str], amount: str, mode: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = _partition_id()
        segments = 0
        # first segment: key, rows, first amount, cents after the first row, all cents,
        # closest distance of a later scaled amount to a .5 tie, and their absolute sum
        first = None
        last_key = None
        st = _State()
        for pdf, a, b, kt, cont in _runs(batches, keys):
            x = pdf[amount].to_numpy(dtype=np.float64)[a:b]
            if not cont:
                segments += 1
                st = _State()
            cx = np.floor(100.0 * x + 0.5).astype(np.int64)
            if segments == 1:
                rest = x[1:] if first is None else x
                if first is None:
                    first = [kt, 0, float(x[0]), 0, 0, math.inf, 0.0]
                    first[3] = int(cx[1:].sum())
                else:
                    first[3] += int(cx.sum())
                first[1] += len(x)
                first[4] += int(cx.sum())
                if len(rest):
                    scaled = 100.0 * rest
                    first[5] = min(first[5], float(np.min(np.abs(scaled - np.floor(scaled) - 0.5))))
                    first[6] += float(np.sum(np.abs(scaled))) + len(rest)
            _, st = _advance(mode, x, st)
            last_key = kt
        if first is None:
            return
        yield pd.DataFrame({
            "pid": [pid], "segments": [segments], "first_key": [first[0]], "first_n": [first[1]],
            "first_x": [first[2]], "first_rest_cents": [first[3]], "first_all_cents": [first[4]],
            "first_rest_tie": [first[5]], "first_rest_abs": [first[6]],
            "last_key": [last_key], "last_state": [json.dumps(st.as_list())],
        })

    return run


# Relative rounding error allowed per step when deciding that a partition's estimate
# is exact: a few units in the last place of the running total in cents.
_STEP_ERROR = 8 * 2.0 ** -53
# Cents on each side of an estimated start from which a partition is folded too.
_WINDOW = 4096


def _window(start: _State) -> np.ndarray:
    """Totals that a partition may start from, around an estimate, in order; the total after
    a key's first row is known exactly and need not be whole cents."""
    if start.count == 1:
        return np.array([start.total])
    return (np.floor(100.0 * start.total + 0.5) + np.arange(-_WINDOW, _WINDOW + 1)) / 100.0


class _WindowFold:
    """Folds amounts stepwise from many starts at once.

    A step never changes the order of two totals, and totals that meet stay equal, so
    each distinct total is kept once with the first start that leads to it.  Only
    amounts within rounding error of a .5 tie can move two totals differently; all
    others add the same cents to each.
    """

    def __init__(self, starts: np.ndarray):
        self.starts = starts
        self.begins = np.arange(len(starts))
        self.cents: np.ndarray | None = None

    def _step(self, totals: np.ndarray, x: float) -> None:
        cents = np.floor(100.0 * (totals + x) + 0.5)
        if len(cents) > 1:
            new = np.concatenate([[True], cents[1:] != cents[:-1]])
            cents, self.begins = cents[new], self.begins[new]
        self.cents = cents

    def add(self, x: np.ndarray) -> None:
        if self.cents is None:
            self._step(self.starts, x[0])
            x = x[1:]
        scaled = 100.0 * x
        sums = np.concatenate([[0.0], np.cumsum(np.floor(scaled + 0.5))])
        reach = np.abs(self.cents).max() + np.abs(scaled).sum() + len(x) + 2.0
        done = 0
        for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) <= _STEP_ERROR * reach).tolist():
            self._step((self.cents + (sums[i] - sums[done])) / 100.0, x[i])
            done = i + 1
        self.cents = self.cents + (sums[-1] - sums[done])


def _check(keys: Sequence[str], amount: str, starts: dict[int, _State]):
    """End cents of each given single-key partition, for every start in its window."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = _partition_id()
        if pid not in starts:
            for _ in batches:
                pass
            return
        fold = _WindowFold(_window(starts[pid]))
        for pdf in batches:
            if len(pdf):
                fold.add(pdf[amount].to_numpy(dtype=np.float64))
        yield pd.DataFrame({"pid": [pid], "begins": [fold.begins.tolist()], "ends": [fold.cents.tolist()]})

    return run


@dataclass
class _Ends:
    """What a check found for one partition: its end cents by the start's place in the window."""

    around: _State
    begins: list[int]
    ends: list[float]

    def of(self, start: _State) -> tuple[float, bool]:
        """End cents from ``start``, and whether they are exact or carried over from the nearest start."""
        starts = _window(self.around)
        at = min(int(np.searchsorted(starts, start.total)), len(starts) - 1)
        end = self.ends[bisect_right(self.begins, at) - 1]
        if starts[at] == start.total:
            return end, True
        return end + math.floor(100.0 * (start.total - float(starts[at])) + 0.5), False


def _estimate_is_exact(start: _State, row) -> bool:
    """True when every step after the first adds exactly ``cents(x)``: each scaled
    amount is farther from a .5 tie than the rounding error of any total the
    partition can reach."""
    reach = abs(start.total) * 100.0 + abs(float(row["first_x"])) * 100.0 + float(row["first_rest_abs"]) + 2.0
    return float(row["first_rest_tie"]) > _STEP_ERROR * reach


def _apply_estimate(mode: str, start: _State, row) -> _State:
    """State after a partition that holds only one key, estimated from its cent sums."""
    n = int(row["first_n"])
    if mode == CENTS:
        first = start.first if start.count > 0 else float(row["first_x"])
        return _State(start.count + n, 0.0, start.cents + int(row["first_all_cents"]), first)
    c = math.floor(100.0 * (start.total + float(row["first_x"])) + 0.5) + int(row["first_rest_cents"])
    return _State(start.count + n, c / 100.0)


def _plan_starts(mode: str, summary: list, checked: dict[int, _Ends]):
    """Carry states into continuing partitions, walking partitions in order.

    ``checked`` has the ends of single-key partitions from check passes; other ends come
    from the partition's own fold or a cent-sum estimate.
    Returns the starts, the partitions whose last key continues into the next
    partition, and the single-key partitions whose end is exact for their start.
    """
    starts: dict[int, _State] = {}
    continues: set[int] = set()
    exact: set[int] = set()
    prev_key = None
    prev_state = None
    prev_pid = None
    for row in summary:
        pid = int(row["pid"])
        if prev_key is not None and row["first_key"] == prev_key:
            continues.add(prev_pid)
            start = prev_state
            starts[pid] = start
            if int(row["segments"]) == 1:
                end = _apply_estimate(mode, start, row)
                if mode == CENTS or _estimate_is_exact(start, row):
                    exact.add(pid)
                elif pid in checked:
                    cents, known = checked[pid].of(start)
                    end = _State(end.count, cents / 100.0)
                    if known:
                        exact.add(pid)
            else:
                end = _State.of(json.loads(row["last_state"]))
        else:
            end = _State.of(json.loads(row["last_state"]))
        prev_key, prev_state, prev_pid = row["last_key"], end, pid
    return starts, continues, exact


def _exact_starts(ranged: DataFrame, keys, amount, mode) -> tuple[dict[int, list], set[int]]:
    summary = sorted((r.asDict() for r in ranged.mapInPandas(_summarize(keys, amount, mode), _SUMMARY).collect()),
                     key=lambda r: r["pid"])
    if mode == CENTS:
        starts, continues, _ = _plan_starts(mode, summary, {})
        return {p: s.as_list() for p, s in starts.items()}, continues
    single = {int(r["pid"]) for r in summary if int(r["segments"]) == 1}
    checked: dict[int, _Ends] = {}
    for _ in range(len(summary) + 1):
        starts, continues, exact = _plan_starts(mode, summary, checked)
        unsure = [p for p in starts if p in single and p not in exact]
        if not unsure:
            return {p: s.as_list() for p, s in starts.items()}, continues
        # Later starts depend on the first unsure one, so their windows move along.
        todo = {p: s for p, s in starts.items() if p in single and p >= unsure[0]}
        ends = ranged.mapInPandas(_check(keys, amount, todo), "pid int, begins array<int>, ends array<double>")
        for r in ends.collect():
            checked[r["pid"]] = _Ends(todo[r["pid"]], r["begins"], r["ends"])
    raise RuntimeError("ordered fold did not settle")  # each round fixes at least one partition


def partition_count(df: DataFrame) -> int:
    """Partitions for ranging ``df``: the session's shuffle partitions, which a cluster
    sizes for its data, or fewer when Spark estimates less than ``MIN_PARTITION_BYTES``
    per partition.  An estimate never raises the count, since estimates of joins can be
    far too large."""
    base = default_parallelism(df.sparkSession)
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # no estimate: keep the session's setting
        return base
    return max(1, min(base, math.ceil(size / MIN_PARTITION_BYTES)))


def _range(df: DataFrame, keys: Sequence[str], order: Sequence[str], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    n = num_partitions or partition_count(df)
    sort_cols = [F.col(c).asc_nulls_first() for c in list(keys) + list(order)]
    return df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str = "total_sales",
                  mode: str = CENTS, out: str = "running_sales", num_partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` with its key's total up to and including it, in ``order``.

    ``order`` should be a total order within a key; it is extended by every other
    column so that ties are broken the same way in every pass.
    """
    keys, order = list(keys), list(order)
    order = order + [c for c in df.columns if c not in keys and c not in order]
    ranged = _range(df, keys, order, num_partitions)
    starts, _ = _exact_starts(ranged, keys, amount, mode)
    out_schema = T.StructType(list(ranged.schema.fields) + [T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = _partition_id()
        st = _State()
        first_seen = False
        for pdf, runs in _segments(batches, keys):
            x = pdf[amount].to_numpy(dtype=np.float64)
            values = np.empty(len(pdf), dtype=np.float64)
            for a, b, kt, cont in runs:
                if not cont:
                    st = _State.of(starts[pid]) if (not first_seen and pid in starts) else _State()
                    first_seen = True
                values[a:b], st = _advance(mode, x[a:b], st)
            yield pdf.assign(**{out: values})

    return ranged.mapInPandas(run, out_schema)


def final_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str = "total_sales",
                mode: str = STEPWISE, out: str = "total_sales", num_partitions: int | None = None) -> DataFrame:
    """One row per key with its total after all of its rows, folded in ``order``."""
    keys, order = list(keys), list(order)
    order = order + [c for c in df.columns if c not in keys and c not in order]
    ranged = _range(df.select(*keys, *order), keys, order, num_partitions)
    starts, continues = _exact_starts(ranged, keys, amount, mode)
    key_fields = [ranged.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = _partition_id()
        rows = []
        st = None
        key_values = None
        first_seen = False
        for pdf, a, b, kt, cont in _runs(batches, keys):
            if not cont:
                if st is not None:
                    rows.append(key_values + [_value(mode, st)])
                st = _State.of(starts[pid]) if (not first_seen and pid in starts) else _State()
                first_seen = True
                key_values = [pdf[k].iloc[a] for k in keys]
            _, st = _advance(mode, pdf[amount].to_numpy(dtype=np.float64)[a:b], st)
            if len(rows) >= 10000:
                yield pd.DataFrame(rows, columns=keys + [out])
                rows = []
        if st is not None and pid not in continues:
            rows.append(key_values + [_value(mode, st)])
        if rows:
            yield pd.DataFrame(rows, columns=keys + [out])

    return ranged.mapInPandas(run, out_schema)
