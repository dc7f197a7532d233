"""Toxicity of documents and the sentences that cause it, learnt from labels of whole documents.

Multiple-instance learning: a document is toxic if at least one of its
sentences is. A logistic model over the words of a sentence gives the chance
that it is toxic; the document's chance is their noisy-or. Training follows
the gradient of the documents' likelihood, so sentences need no labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from daybook.llm.samples import fold, labelled_texts
from daybook.llm.textarrays import fingerprints, lower_case, slices, sum_by_text, text_bytes, words

#: Words are told apart by this many hash values.
BUCKETS = 1 << 18
#: A word counts as a whole and by its first bytes, so that forms of one stem share what is learnt.
STEMS = (5, 6, 7)
#: Documents of each class to learn from, at most.
SAMPLE_PER_CLASS = 2500
#: The words and stems that tell the classes apart best take part in training.
FEATURES = 4000

# a word is a run of letters, digits and bytes of non-ASCII characters
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?\n"]] = True


@dataclass(frozen=True)
class SentenceModel:
    bias: float
    weights: np.ndarray


def sentences(data: np.ndarray, offsets: np.ndarray):
    """Sentences of all texts: the buckets of each word and its stems, the first word of each sentence, the first sentence of each text, and the words' starts and ends."""
    low = lower_case(data)
    starts, ends, first = words(low, offsets, _SEPARATOR)
    forms = [fingerprints(low, starts, ends)]
    forms += [fingerprints(low, starts, np.minimum(ends, starts + k)) ^ np.uint64(k) for k in STEMS]
    bucket = (np.column_stack(forms) % np.uint64(BUCKETS)).astype(np.int32)
    stops = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_ENDS_SENTENCE[data], out=stops[1:])
    new = np.ones(len(starts), bool)
    if len(starts):
        new[1:] = np.diff(stops[starts]) > 0
        new[first[:-1][first[:-1] < len(starts)]] = True
    begin = np.flatnonzero(new)
    return bucket, np.append(begin, len(starts)), np.searchsorted(begin, first), starts, ends


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def telling(word: np.ndarray, doc: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The buckets found in a clearly larger share of toxic documents than of others, best first."""
    pair = doc.astype(np.int64)  # worked on in place: there are as many as words in the sample
    pair *= BUCKETS
    pair += word
    pair.sort()
    pair = pair[np.concatenate([pair[:1] >= 0, pair[1:] != pair[:-1]])]
    toxic = y[pair // BUCKETS] == 1
    n, m = max(int((y == 1).sum()), 1), max(int((y == 0).sum()), 1)
    a, b = (np.bincount(pair[k] % BUCKETS, minlength=BUCKETS) for k in (toxic, ~toxic))
    share = (a + b) / (n + m)
    z = (a / n - b / m) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n + 1 / m))
    best = np.argsort(-z, kind="stable")[:FEATURES]
    return best[(z[best] > 2.5) & (a[best] >= 3)]


def fit(texts: DataFrame, steps: int = 250, rate: float = 0.1, penalty: float = 1e-5) -> SentenceModel:
    """Learn from ``text``, ``y`` and ``weight`` of a bounded sample.

    The executors turn texts into word numbers; the driver holds those of the
    sample alone. Without any toxic example every score is close to 0.
    """
    def features(batches):
        for part in slices(batches, "text"):
            bucket, sentence, first, _, _ = sentences(*text_bytes(part.column("text")))
            length = np.diff(sentence)
            yield pa.RecordBatch.from_arrays([
                part.column("y"), part.column("weight"),
                pa.array([length[a:b] for a, b in zip(first, first[1:])], pa.list_(pa.int32())),
                pa.array([bucket[sentence[a]:sentence[b]].ravel() for a, b in zip(first, first[1:])], pa.list_(pa.int32()))],
                names=["y", "weight", "lengths", "buckets"])

    found = texts.mapInArrow(features, "y int, weight double, lengths array<int>, buckets array<int>").toArrow().combine_chunks()
    weights = np.zeros(BUCKETS, np.float32)
    y, weight = found["y"].to_numpy(), found["weight"].to_numpy()
    if not len(y) or not y.any():
        return SentenceModel(-12.0, weights)
    flat = lambda name: pa.concat_arrays([c.flatten() for c in found[name].chunks]).to_numpy()
    sizes = np.concatenate([c.value_lengths().to_numpy() for c in found["lengths"].chunks])
    doc = np.repeat(np.arange(len(y), dtype=np.int32), sizes)  # of each sentence
    first = np.concatenate([[0], np.cumsum(sizes)])
    lengths, word = flat("lengths") * (1 + len(STEMS)), flat("buckets")
    del found
    sentence = np.repeat(np.arange(len(doc), dtype=np.int32), lengths)  # of each word
    used = telling(word, doc[sentence], y)
    number = np.full(BUCKETS, -1, np.int32)
    number[used] = np.arange(len(used))
    taken = number[word] >= 0
    word, sentence = number[word[taken]].astype(np.int64), sentence[taken].astype(np.int64)

    weight = weight / weight.sum()
    parameter, bias_at = np.zeros(len(used) + 1), len(used)
    parameter[bias_at] = -5
    slope, square = np.zeros_like(parameter), np.zeros_like(parameter)
    for step in range(1, steps + 1):
        z = parameter[bias_at] + np.bincount(sentence, parameter[word], len(doc))
        none = np.minimum(-sum_by_text(softplus(z), first), -1e-12)  # log of the chance that no sentence is toxic
        pull = np.where(y == 1, -np.exp(none) / -np.expm1(none), 1.0) * weight
        by_sentence = pull[doc] / (1 + np.exp(-np.clip(z, -40, 40)))
        gradient = np.append(np.bincount(word, by_sentence[sentence], len(used)), by_sentence.sum())
        gradient[:-1] += penalty * parameter[:-1]
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameter -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights[used] = parameter[:-1]
    return SentenceModel(float(parameter[bias_at]), weights)


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_sentences``, those with a chance of a half or more.

    A text without words scores 0. Other columns stay; columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB whatever the data
    kept = [c for c in docs.columns if c not in (text_col, "score", "toxic_sentences")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`"))

    def run(batches):
        bias, weights = shared.value.bias, shared.value.weights
        for part in slices(batches, text_col):
            data, offsets = text_bytes(part.column(text_col))
            bucket, sentence, first, starts, ends = sentences(data, offsets)
            z = bias + sum_by_text(weights[bucket].sum(axis=1), sentence)
            score = -np.expm1(-sum_by_text(softplus(z), first))
            bad = np.flatnonzero(z >= 0)
            text = [data[starts[sentence[i]]:ends[sentence[i + 1] - 1]].tobytes().decode("utf-8", "replace") for i in bad]
            at = np.searchsorted(bad, first)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.clip(score, 0, 1)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(text, pa.string()))],
                names=[*part.schema.names, "score", "toxic_sentences"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType()), StructField("toxic_sentences", ArrayType(StringType()))]))


def toxicity_of_documents(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; the last fifth is held out to measure it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    model = fit(labelled_texts(docs, labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("y")), SAMPLE_PER_CLASS))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
