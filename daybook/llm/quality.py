"""Quality of documents: a generalised additive model with pairwise interactions.

A text is described by a few plain measures (share of capitals, of signs, of
repeated words ...). Each measure is cut into bins, and boosting goes round
the measures, each time growing one shallow tree on a single measure and
adding it to that measure's table; then the pairs of measures that explain
most of what is left get tables of their own. A score is the sum of one table
entry per measure and pair, so the model can be read as a set of curves.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from daybook.llm.samples import fold, labelled_texts
from daybook.llm.textarrays import fingerprints, lower_case, slices, sum_by_text, text_bytes, windows, words

#: Documents of each class to learn from, at most.
SAMPLE_PER_CLASS = 6000
BINS, PAIR_BINS, PAIRS = 32, 8, 6

MEASURES = (
    "words", "word_length", "capitals", "signs", "digits", "bars", "lines", "sentence_ends",
    "distinct_words", "distinct_pairs", "words_with_sign_end", "short_words", "non_ascii", "longest_word")

_CAPITAL, _LETTER, _DIGIT, _SIGN, _END = (np.zeros(256, bool) for _ in range(5))
_CAPITAL[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT[48:58] = True
_SIGN[33:48] = _SIGN[58:65] = _SIGN[91:97] = _SIGN[123:127] = True
_END[[ord(c) for c in ".!?"]] = True


def distinct_share(prints: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many different fingerprints each text has, as a share of all of its own; 1 if it has none."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    keys = np.sort((text << np.uint64(40)) | (prints >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    different = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(count))
    return np.where(count > 0, different / np.maximum(count, 1), 1.0)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MEASURES for each text; an empty text has the same row as any other empty one."""
    starts, ends, first = words(data, offsets)
    n, size = np.diff(first), np.maximum(np.diff(offsets), 1)
    some = np.maximum(n, 1)
    length = ends - starts
    prints = fingerprints(lower_case(data), starts, ends)
    pairs, _, first_pair = windows(prints, first, 2)
    # one count per kind of byte
    share = lambda table: sum_by_text(table[data], offsets)
    letters = np.maximum(share(_LETTER), 1)
    longest = np.zeros(len(n))
    full = n > 0
    if full.any():
        longest[full] = np.maximum.reduceat(length, first[:-1][full])
    bar, line = data == ord("|"), data == ord("\n")
    return np.column_stack([
        np.log1p(n), sum_by_text(length, first) / some, share(_CAPITAL) / letters, share(_SIGN) / size, share(_DIGIT) / size,
        sum_by_text(bar, offsets) / some, sum_by_text(line, offsets) / some, share(_END) / some,
        distinct_share(prints, first), distinct_share(pairs, first_pair),
        sum_by_text(_SIGN[data[ends - 1]] if len(ends) else np.zeros(0), first) / some,
        sum_by_text(length <= 3, first) / some, share(np.arange(256) >= 128) / size, np.log1p(longest)])


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float
    tables: np.ndarray  # measure, bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair, bin of the first, bin of the second

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.full(len(x), self.base)
        for j, edges in enumerate(self.edges):
            z += self.tables[j][np.searchsorted(edges, x[:, j])]
        coarse = [np.searchsorted(e, x[:, j]) for j, e in enumerate(self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            z += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-z))


def _leaf(g, h):
    return -g / (h + 1.0)


def _gain(g, h):
    return g * g / (h + 1.0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of each bin after up to ``depth`` levels of best cuts, from sums of gradient and curvature by bin."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax())
        if gain[cut] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([shallow_tree(g[:cut + 1], h[:cut + 1], depth - 1), shallow_tree(g[cut + 1:], h[cut + 1:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def shallow_pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut into four quadrants: what it gains, and the value of each cell."""
    sg, sh = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    quadrants = lambda s: (s[1:-1, 1:-1], s[1:-1, -1:] - s[1:-1, 1:-1], s[-1:, 1:-1] - s[1:-1, 1:-1], s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1])
    parts = list(zip(quadrants(sg), quadrants(sh)))
    gain = sum(_gain(a, b) for a, b in parts)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty_like(g)
    for (a, b), where in zip(parts, ((slice(None, i + 1), slice(None, j + 1)), (slice(None, i + 1), slice(j + 1, None)),
                                     (slice(i + 1, None), slice(None, j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        out[where] = _leaf(a[i, j], b[i, j])
    return float(gain[i, j]), out


def fit_additive(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 120, rate: float = 0.2) -> AdditiveModel:
    """Boost tables for single measures in turn, then tables for the most telling pairs."""
    if len(y) == 0:
        x, y, weight = np.zeros((1, len(MEASURES))), np.zeros(1), np.ones(1)
    cuts = lambda j, n: np.unique(np.quantile(x[:, j], np.arange(1, n) / n))
    edges, pair_edges = ([cuts(j, n) for j in range(x.shape[1])] for n in (BINS, PAIR_BINS))
    fine = [np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)]
    coarse = [np.searchsorted(e, x[:, j]) for j, e in enumerate(pair_edges)]
    weight = weight * len(y) / weight.sum()
    share = np.clip(np.average(y, weights=weight), 1e-4, 1 - 1e-4)
    z = np.full(len(y), np.log(share / (1 - share)))
    model = AdditiveModel(edges, pair_edges, float(z[0]), np.zeros((len(edges), BINS)), [], np.zeros((PAIRS, PAIR_BINS, PAIR_BINS)))

    def slopes():
        p = 1 / (1 + np.exp(-z))
        return weight * (p - y), weight * p * (1 - p)

    for _ in range(rounds):
        for j, at in enumerate(fine):
            g, h = slopes()
            step = rate * shallow_tree(np.bincount(at, g, BINS), np.bincount(at, h, BINS))
            model.tables[j] += step
            z += step[at]

    def pair_step(a: int, b: int):
        g, h = slopes()
        cell = coarse[a] * PAIR_BINS + coarse[b]
        return cell, *shallow_pair_tree(*(np.bincount(cell, v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in (g, h)))

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -pair_step(*p)[1])
    model.pairs.extend(ranked[:PAIRS])
    for _ in range(rounds // 4):
        for k, pair in enumerate(model.pairs):
            cell, _, step = pair_step(*pair)
            model.pair_tables[k] += rate * step
            z += rate * step.ravel()[cell]
    return model


def measured(rows: DataFrame, text_col: str) -> DataFrame:
    """Replace the text by ``measures``, an array of doubles."""
    def run(batches):
        for part in slices(batches, text_col):
            at = part.schema.get_field_index(text_col)
            x = measures(*text_bytes(part.column(at)))
            columns = [c for i, c in enumerate(part.columns) if i != at]
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*columns, flat], names=[*(n for i, n in enumerate(part.schema.names) if i != at), "measures"])

    return rows.mapInArrow(run, StructType([*(f for f in rows.schema.fields if f.name != text_col), StructField("measures", ArrayType(DoubleType()))]))


def fit(texts: DataFrame) -> AdditiveModel:
    """Learn from ``text``, ``y`` and ``weight`` of a bounded sample; only measures reach the driver."""
    found = measured(texts, "text").toPandas()
    x = np.array(found["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit_additive(x, found["y"].to_numpy(float), found["weight"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better); a null text counts as empty. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few tables, whatever the data
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"])

    def run(batches):
        for part in slices(batches, text_col):
            score = shared.value.score(measures(*text_bytes(part.column(text_col))))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*part.schema.names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def fitted_on_labels(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The quality model for documents, from all labels but those of the held-out fifth."""
    labels = labels.where(fold(F.col("doc_id"), 5) != 0).select(F.col("doc_id").alias("id"), F.col("quality").alias("y"))
    return fit(labelled_texts(docs, labels, SAMPLE_PER_CLASS))


def quality_of_documents(spark, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones; the last fifth is held out to measure it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fitted_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
