"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so has each of a few
feature pairs. The tables are learnt by boosting: shallow trees take turns
over the features, each correcting what all tables together still miss.
A text's score is the sum of its table entries, put through the logistic curve.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.session import shared_root

MAX_TRAINING_ROWS = 40_000
BINS = 64
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 200
PAIR_ROUNDS = 60
RATE = 0.1
LEAST_ROWS = 20
FEATURES = ["words", "word_length", "upper_words", "capitalised_words", "symbols", "symbol_ends", "stops", "digits",
            "distinct_words", "echoes", "repeated_lines", "line_words", "bars", "worst_part"]
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = True
SYMBOL_END = re.compile(r"[!#$%&*+/<=>@\[\\\]^_`{|}~](?=\s|$)")


def measure(text: str) -> tuple[float, ...]:
    """The values of FEATURES for one whole text; an empty text has zeros."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, lines = len(words), [x for x in text.split("\n") if x.strip()]
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype="uint8")
    counts = np.bincount(raw, minlength=256)
    marks = np.fromiter((w.isupper() or not w[-1].isalnum() and w[-1] not in ".,;:?\"')" for w in words), dtype="float64", count=n)
    marks[1:] += np.fromiter(map(eq, words, words[1:]), dtype="float64", count=n - 1)
    parts = np.add.reduceat(marks, np.arange(0, n, 50)) / 50
    return (np.log1p(n), len(text) / n, sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n,
            counts[SYMBOLS].sum() / len(raw), len(SYMBOL_END.findall(text)) / n, (counts[46] + counts[44]) / n,
            counts[48:58].sum() / len(raw), len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)), counts[124] / n, float(parts.max()))


def measured(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, features) for every row; nulls count as empty texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measure(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["id", "features"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, features array<double>")


def best_cut(hits: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best single cut through binned sums."""
    h, w, n = np.cumsum(hits)[:-1], np.cumsum(weights)[:-1], np.cumsum(rows)[:-1]
    rest_h, rest_w = hits.sum() - h, weights.sum() - w
    gain = h * h / (w + 1) + rest_h * rest_h / (rest_w + 1)
    gain = np.where((n >= LEAST_ROWS) & (rows.sum() - n >= LEAST_ROWS), gain, -1.0)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (-1.0, 0)


def shallow_tree(hits: np.ndarray, weights: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """A regression tree over binned sums, as one value per bin."""
    gain, cut = best_cut(hits, weights, rows) if depth else (-1.0, 0)
    if gain < 0:
        return np.full(len(hits), hits.sum() / (weights.sum() + 1))
    return np.concatenate([shallow_tree(hits[s], weights[s], rows[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def shallow_grid(hits: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A two-level tree over two features: the better first cut, then a cut of each side on the other feature."""
    flip = best_cut(hits.sum(0), weights.sum(0), rows.sum(0))[0] > best_cut(hits.sum(1), weights.sum(1), rows.sum(1))[0]
    if flip:
        hits, weights, rows = hits.T, weights.T, rows.T
    _, cut = best_cut(hits.sum(1), weights.sum(1), rows.sum(1))
    out = np.empty(hits.shape)
    for s in (slice(cut), slice(cut, None)):
        out[s] = shallow_tree(hits[s].sum(0), weights[s].sum(0), rows[s].sum(0), 1)
    return out.T if flip else out


@dataclass
class AdditiveModel:
    """Cut points and lookup tables; ``score`` adds up a row's entries."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    grids: np.ndarray

    @staticmethod
    def bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(edges)])

    def score(self, values: np.ndarray) -> np.ndarray:
        fine, coarse = self.bins(values, self.edges), self.bins(values, self.pair_edges)
        total = self.base + sum(table[b] for table, b in zip(self.tables, fine))
        for grid, (i, j) in zip(self.grids, self.pairs):
            total = total + grid[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from feature rows and 0/1 labels; without both labels the score is their smoothed mean."""
    count, width = values.shape
    mean = (labels.sum() + 0.5) / (count + 1)
    quantiles = lambda n: [np.unique(np.quantile(values[:, i], np.arange(1, n) / n)) if count else np.empty(0) for i in range(width)]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), quantiles(BINS), np.zeros((width, BINS)), [], quantiles(PAIR_BINS), np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(labels)) < 2:
        return model
    fine, coarse = model.bins(values, model.edges), model.bins(values, model.pair_edges)
    total = np.full(count, model.base)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        chance = 1 / (1 + np.exp(-total))
        return tuple(np.bincount(where, w, minlength=size) for w in (labels - chance, chance * (1 - chance), None))

    for _ in range(ROUNDS):
        for i in range(width):
            step = RATE * shallow_tree(*sums(fine[i], BINS))
            model.tables[i] += step
            total += step[fine[i]]
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i in range(width) for j in range(i)}
    grid = lambda pair: [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2)]
    gains = {}
    for pair in cells:
        hits, weights, _ = grid(pair)
        gains[pair] = float((shallow_grid(*grid(pair)) * hits).sum())
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.grids = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for p, pair in enumerate(model.pairs):
            step = RATE * shallow_grid(*grid(pair))
            model.grids[p] += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(id_col: str) -> Column:
    """The quarter of all ids that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """One row (id, held_out, score) per row of ``documents``; the score (0 to 1) is higher the likelier label 1 is.

    The model is fitted on about ``max_training_rows`` labelled rows at most,
    chosen by a hash of their id, none of them held out (see ``held_out``).
    Null texts are scored as empty ones. Rows with a null id are scored, but
    not learnt from. If an id has several labels, the smallest counts. Without
    labelled rows every score is 0.5.
    """
    spark = documents.sparkSession
    shared_root(spark)
    rows = measured(documents, id_col, text_col).checkpoint()
    known = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
             .where(~held_out("id")).groupBy("id").agg(F.min("label").alias("label")))
    every = max(1, -(-known.count() // max_training_rows))
    training = rows.join(known.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0), "id").select("id", "features", "label").toPandas()
    training = training.sort_values("id", kind="stable")
    values = np.array(training["features"].tolist(), dtype="float64").reshape(-1, len(FEATURES))
    model = fit(values, training["label"].to_numpy(dtype="float64"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            features = np.array(pdf["features"].tolist(), dtype="float64").reshape(-1, len(FEATURES))
            yield pd.DataFrame({"id": pdf["id"], "score": model.score(features)})

    return rows.mapInPandas(run, "id long, score double").select("id", held_out("id").alias("held_out"), "score")
