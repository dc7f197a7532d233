"""Languages of documents, as shares of a mixture.

A document may hold several languages. Every stretch of a few words comes from
one of them, with the likelihood its letter trigrams have in that language.
Expectation-maximisation finds the share of each language; languages are then
taken out one by one as long as the likelihood, less a penalty for each
language in use, does not fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from daybook.llm.samples import fold
from daybook.llm.textarrays import lower_case, ragged_index, slices, sum_by_text, text_bytes, words

#: Trigrams are told apart by this many hash values.
BUCKETS = 1 << 15
#: Words of a stretch, which is taken to be in one language.
STRETCH = 8
STEPS = 8

UNKNOWN = "und"

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LETTER_OR_GAP = np.where(_SEPARATOR, 0, np.arange(256)).astype(np.uint32)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that end at each place; everything but letters counts as a gap, and so does the time before a text."""
    x = _LETTER_OR_GAP[lower_case(data)]
    h = x * np.uint32(0x9E3779B1)
    starts = offsets[offsets < len(data)]
    for back, factor in ((1, np.uint32(0x85EBCA6B)), (2, np.uint32(0xC2B2AE35))):
        before = np.zeros_like(x)
        before[back:] = x[:-back]
        for k in range(back):
            after = starts + k
            before[after[after < len(data)]] = 0
        h += before * factor
    h ^= h >> np.uint32(15)
    return ((h * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int32)


def trigram_counts(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """How often each trigram occurs in each language, over all rows of ``text`` and ``lang``.

    Tasks add up their own rows and send one row per language; only the
    totals, one table per language, reach the driver.
    """
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            gram = trigrams(data, offsets)
            langs = part.column("lang").dictionary_encode()
            size = np.diff(offsets)
            code = np.repeat(langs.indices.to_numpy(), size)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                total[lang] = total.get(lang, 0) + np.bincount(gram[code == k], minlength=BUCKETS)
        for lang, counts in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [counts.astype(np.int64).tobytes()]})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"lang": [key[0]], "counts": [total.tobytes()]})

    rows = docs.where("lang is not null and text is not null").select("text", "lang")
    found = rows.mapInArrow(count, "lang string, counts binary").groupBy("lang").applyInPandas(add, "lang string, counts binary").collect()
    found.sort(key=lambda r: r["lang"])
    return [r["lang"] for r in found], np.array([np.frombuffer(r["counts"], np.int64) for r in found]).reshape(-1, BUCKETS)


class LanguageModel:
    """Log-likelihood of each trigram in each language, from counts."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        self.logs = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)).T.astype(np.float32)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The share of each language in each text, one row per text; zeros for a text without words."""
        n_langs = len(self.langs)
        starts, ends, first = words(data, offsets, _SEPARATOR)
        texts = len(offsets) - 1
        if not len(starts) or not n_langs:
            return np.zeros((texts, n_langs))
        # a stretch never crosses the end of a text
        begin = np.unique(np.concatenate([first[:-1][np.diff(first) > 0], first[:-1].repeat((np.diff(first) + STRETCH - 1) // STRETCH)
                                          + ragged_index(np.zeros(texts, np.int64), (np.diff(first) + STRETCH - 1) // STRETCH) * STRETCH]))
        stop = np.append(begin[1:], len(starts))
        gram = trigrams(data, offsets)
        logs = np.column_stack([self._between(column[gram], starts[begin], ends[stop - 1]) for column in self.logs.T])
        top = logs.max(axis=1)
        likely = np.exp(logs - top[:, None])
        unit = np.searchsorted(begin, first)
        return self._select(likely, unit)

    @staticmethod
    def _between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1)
        np.cumsum(values, out=total[1:])
        return total[ends] - total[starts]

    def _select(self, likely: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Fit the shares with all languages, then drop languages while the penalised likelihood does not fall."""
        n = np.diff(unit)
        text = np.repeat(np.arange(len(n)), n)
        allowed = np.ones((len(n), likely.shape[1]))

        def fit(allowed):
            share = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
            for step in range(STEPS + 1):
                joint = share[text] * likely
                total = np.maximum(joint.sum(axis=1), 1e-300)
                if step < STEPS:
                    share = sum_by_text(joint / total[:, None], unit) / np.maximum(n, 1)[:, None]
            penalty = 0.5 * np.log(np.maximum(n, 2)) + 1
            return share, sum_by_text(np.log(total), unit) - penalty * allowed.sum(axis=1)

        share, value = fit(allowed)
        for _ in range(likely.shape[1] - 1):
            trial = allowed.copy()
            least = np.where(allowed > 0, share, np.inf).argmin(axis=1)
            many = allowed.sum(axis=1) > 1
            trial[np.arange(len(n))[many], least[many]] = 0
            new_share, new_value = fit(trial)
            better = many & (new_value >= value)
            if not better.any():
                break
            allowed[better], share[better], value[better] = trial[better], new_share[better], new_value[better]
        return np.where(n[:, None] > 0, share, 0)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, its share of the text as ``score``, and ``lang_shares`` of all languages in use.

    A text that is null or has no letter is ``und`` with score 0. Other columns
    stay; columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one table per language
    new = ("lang_pred", "score", "lang_shares")
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new])

    def run(batches):
        m = shared.value
        names = np.array([*m.langs, UNKNOWN], object)
        for part in slices(batches, text_col):
            data, offsets = text_bytes(part.column(text_col))
            share = m.shares(data, offsets)
            best = share.argmax(axis=1) if m.langs else np.zeros(len(share), int)
            score = share[np.arange(len(share)), best] if m.langs else np.zeros(len(share))
            ascii_letters = sum_by_text(_ASCII_LETTER[data], offsets)
            known = (score > 0)
            for i in np.flatnonzero(ascii_letters == 0):  # rare: look at each character
                known[i] &= any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
            text, lang = np.nonzero((share > 0.005) & known[:, None])
            found = pa.MapArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(share) + 1)), pa.int32()), pa.array(names[lang], pa.string()), pa.array(share[text, lang]))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                 pa.array(np.clip(np.where(known, score, 0), 0, 1)), found],
                names=[*part.schema.names, *new])

    return rows.mapInArrow(run, StructType([
        *rows.schema.fields, StructField(new[0], StringType()), StructField(new[1], DoubleType()),
        StructField(new[2], MapType(StringType(), DoubleType()))]))


_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def language_of_documents(spark, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the known languages of three quarters of them; the rest is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    part = fold(F.col("doc_id"), 4)
    model = LanguageModel(*trigram_counts(docs.where(part != 2)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (part == 2).alias("held_out"), "lang_pred", "score", "lang_shares")
