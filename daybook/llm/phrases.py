"""Phrases: words that stand together far more often than chance would have it.

Words are numbered by frequency, so that most pairs of neighbouring words have
two small numbers. The table of all pairs is cut into square tiles. Tiles that
many pairs fall into are counted by direct address, one cell per pair; pairs in
all others are sorted and counted as coordinates. Frequent pairs are then
numbered by frequency in their turn, and the same count over a pair and the
word after it gives the phrases of three words.

A phrase can't be more frequent than its parts, so words and pairs that are too
rare are left out before longer phrases are counted. The numbering covers the
most frequent words (or pairs) up to a fixed number; any others that are
frequent enough take a 64-bit fingerprint for a number. Each task counts what it
reads before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from daybook.llm.stored import stored
from daybook.llm.textarrays import fingerprints, lower_case, mix, offsets_of, ragged_index, slices, text_bytes, to_strings, words

#: Words (and pairs) that are numbered by frequency; the numbering goes to every executor, 16 bytes for each.
NUMBERED = 1 << 20
#: A tile covers this many words in each direction; up to TILES x TILES of them are counted by direct address.
TILE, TILES = 1024, 4
#: Pairs of one slice that make direct address worth while in a tile.
DENSE_PAIRS = 1 << 13
#: Pairs a task gathers before it sorts and counts them.
GATHERED = 1 << 20
#: Language of texts without any.
NO_LANGUAGE = "und"

_LANG = np.uint64(0x94D049BB133111EB)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_PIECE_END = np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD_END = _PIECE_END.copy()
_WORD_END[list(b" \t")] = True


class Spoken:
    """The words of a batch of texts: where they stand, their fingerprints by language, and which have a next one."""

    def __init__(self, part: pa.RecordBatch):
        self.lang = part.column(0)
        data, offsets = text_bytes(part.column(1))
        self.data = lower_case(data)
        self.starts, self.ends, first = words(self.data, offsets, _WORD_END)
        tongue, at = text_bytes(self.lang)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        self.lang_prints = fingerprints(tongue, at[:-1], at[1:])
        self.prints = mix(fingerprints(self.data, self.starts, self.ends) ^ (self.lang_prints * _LANG)[self.text])
        ended = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(_PIECE_END[self.data], out=ended[1:])
        self.goes_on = np.zeros(len(self.starts), bool)
        self.goes_on[:-1] = (ended[self.ends[:-1]] == ended[self.starts[1:]]) & (self.text[:-1] == self.text[1:])


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, print, n`` for every word, and for a null word the number of all words of the language."""
    def run(batches):
        for part in slices(batches, "text"):
            s = Spoken(part)
            code, distinct = pd.factorize(s.prints)
            example = np.zeros(len(distinct), np.int64)
            example[code[::-1]] = np.arange(len(code))[::-1]
            sizes = (s.ends - s.starts)[example]
            found = to_strings(s.data[ragged_index(s.starts[example], sizes)], offsets_of(sizes)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [s.lang.take(pa.array(s.text[example])), found, pa.array(distinct.view(np.int64)),
                 pa.array(np.bincount(code, minlength=len(distinct)))], names=["lang", "word", "print", "n"])
            per_text = np.bincount(s.text, minlength=part.num_rows)
            totals = pd.Series(per_text).groupby(s.lang.to_pandas().values).sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals.index, pa.string()), pa.nulls(len(totals), pa.string()), pa.array(np.zeros(len(totals), np.int64)),
                 pa.array(totals.values.astype(np.int64))], names=["lang", "word", "print", "n"])

    return docs.mapInArrow(run, "lang string, word string, print long, n long").groupBy("lang", "word", "print").agg(F.sum("n").alias("n"))


class Numbering:
    """Numbers for fingerprints: by frequency for the most frequent ones, else negative and taken from the fingerprint.

    ``complete`` says that every frequent one is listed; then all others are
    too rare to matter.
    """

    def __init__(self, by_frequency: np.ndarray, complete: bool):
        order = np.argsort(by_frequency, kind="stable")
        self.prints, self.number, self.complete = by_frequency[order], order.astype(np.int64), complete

    def of(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each fingerprint, and whether it may be frequent."""
        code, distinct = pd.factorize(prints)
        number = (distinct | np.uint64(1 << 63)).view(np.int64)
        listed = np.zeros(len(distinct), bool)
        if len(self.prints) and len(distinct):
            place = np.minimum(np.searchsorted(self.prints, distinct), len(self.prints) - 1)
            listed = self.prints[place] == distinct
            number = np.where(listed, self.number[place], number)
        if len(distinct) == 0:
            return np.zeros(0, np.int64), np.zeros(0, bool)
        return number[code], (listed if self.complete else np.ones(len(distinct), bool))[code]


def number_by_frequency(table: DataFrame, most: int) -> Numbering:
    """The numbering of a table's fingerprints (``print``) by their count ``n``.

    A histogram of the counts tells how rare they may be for ``most`` of them
    at the utmost to reach the driver.
    """
    steps = F.floor(F.log2("n") * 32)
    sizes = table.groupBy(steps.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    fitting = np.cumsum([r["n"] for r in sizes], dtype=np.int64) <= most
    listed = [r["step"] for r, fits in zip(sizes, fitting) if fits]
    top = table.where(steps >= (listed[-1] if listed else 1 << 30)).select("print", "n").toArrow()
    prints, n = (top.column(c).to_numpy() for c in ("print", "n"))
    return Numbering(prints[np.lexsort((prints, -n))].view(np.uint64), bool(fitting.all()))


def pair_prints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left.view(np.uint64) * _PAIR + right.view(np.uint64))


class PairCounts:
    """Counts pairs of numbers by tiles."""

    def __init__(self):
        self.tiles: dict[int, np.ndarray] = {}
        self.gathered: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = TILE * TILES
        low = (left >= 0) & (left < edge) & (right >= 0) & (right < edge)
        tile = np.where(low, left // TILE * TILES + right // TILE, TILES * TILES)
        sparse = ~low
        for k in np.flatnonzero(np.bincount(tile, minlength=TILES * TILES + 1)[:-1]):
            here = tile == k
            if k in self.tiles or here.sum() >= DENSE_PAIRS:
                cells = np.bincount(left[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
                self.tiles[k] = self.tiles.get(k, 0) + cells.astype(np.int32)
            else:
                sparse |= here
        self.gathered.append((left[sparse], right[sparse]))
        self.size += int(sparse.sum())
        if self.size >= GATHERED:
            yield from self.sorted_counts()

    def sorted_counts(self) -> Iterator[pa.RecordBatch]:
        """Counts of the pairs gathered so far, by sorting them."""
        if not self.size:
            return
        left, right = (np.concatenate(x) for x in zip(*self.gathered))
        self.gathered, self.size = [], 0
        numbered = (left >= 0) & (right >= 0)
        key, n = np.unique(left[numbered] << 32 | right[numbered], return_counts=True)
        yield from _rows(key >> 32, key & 0xFFFFFFFF, n)
        left, right = left[~numbered], right[~numbered]
        if len(left):
            order = np.lexsort((right, left))
            left, right = left[order], right[order]
            new = np.append(True, (np.diff(left) != 0) | (np.diff(right) != 0))
            at = np.flatnonzero(new)
            yield from _rows(left[at], right[at], np.diff(np.append(at, len(left))))

    def rest(self) -> Iterator[pa.RecordBatch]:
        yield from self.sorted_counts()
        for k, cells in self.tiles.items():
            at = np.flatnonzero(cells)
            yield from _rows(k // TILES * TILE + at // TILE, k % TILES * TILE + at % TILE, cells[at])


def _rows(left: np.ndarray, right: np.ndarray, n: np.ndarray, most: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(left), most):
        yield pa.RecordBatch.from_arrays([pa.array(x[a:a + most].astype(np.int64)) for x in (left, right, n)], names=["left", "right", "n"])


def count_pairs(docs: DataFrame, least: int, word_numbers, pair_numbers=None) -> DataFrame:
    """``left, right, n`` of all neighbours met ``least`` times or more.

    These are two words, or with the numbering of pairs, a pair and the word
    after it. Both numberings are broadcast variables.
    """
    def run(batches):
        counts = PairCounts()
        for part in slices(batches, "text"):
            s = Spoken(part)
            word, known = word_numbers.value.of(s.prints)
            both = np.flatnonzero(s.goes_on[:-1] & known[:-1] & known[1:])
            left = word[both]
            if pair_numbers is not None:
                left, frequent = pair_numbers.value.of(pair_prints(left, word[both + 1]))
                both, left = both[frequent], left[frequent]
                follows = np.flatnonzero(np.diff(both) == 1)  # the next pair starts at the second word and is frequent too
                both, left = both[follows] + 1, left[follows]
            yield from counts.add(left, word[both + 1])
        yield from counts.rest()

    return docs.mapInArrow(run, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _numbered(table: DataFrame, numbering) -> DataFrame:
    @F.pandas_udf("long")
    def number(prints: pd.Series) -> pd.Series:
        return pd.Series(numbering.value.of(prints.to_numpy(np.int64).view(np.uint64))[0])

    return table.withColumn("number", number("print"))


@F.pandas_udf(LongType())
def _pair_print(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(pair_prints(left.to_numpy(np.int64), right.to_numpy(np.int64)).view(np.int64))


def cohesion(a: str, left: str, right: str) -> Column:
    """1,000,000 a² / (left right), rounded down; exact, as the products may pass 64 bits."""
    a, left, right = (f"cast({x} as decimal(18, 0))" for x in (a, left, right))
    return F.expr(f"(cast(1000000 as decimal(38, 0)) * ({a} * {a})) div ({left} * {right})")


def best_by_group(rows: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``. Parts of a group are thinned out on their own first."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)))
    few = few.where(F.col("rank") <= most).drop("rank", "part")
    return few.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= most)


def phrases(docs: DataFrame, least: int = 10, most: int = 2000, text_col: str = "text", lang_col: str = "lang",
            numbered: int = NUMBERED) -> DataFrame:
    """The strongest phrases of two and three words of each language.

    Texts are compared without ASCII case and split at sentence signs and line
    ends; a phrase never crosses those. Null texts hold nothing, and texts
    without a language share ``und``. A phrase met ``a`` times, ``least`` or more, is
    cut where its parts hold together least: ``l`` and ``r`` are how often the
    parts occur, and ``score`` is 1,000,000 a² / (l r), rounded down. A pair is left out if
    half of its occurrences or more lie in one phrase of three words. Returns up to
    ``most`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n,
    score``, where ``n`` counts all words of the language.
    """
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    counted = stored(count_words(docs).where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    totals = counted.where("word is null").select("lang", F.col("n").alias("all_words"))
    single = counted.where("word is not null")
    word_numbers = share(number_by_frequency(single, numbered))
    single = stored(_numbered(single, word_numbers).select("number", "lang", "word", "n"), "numbered-words")
    two = stored(count_pairs(docs, least, word_numbers).withColumn("print", _pair_print("left", "right")), "pairs")
    pair_numbers = share(number_by_frequency(two, numbered))
    two = stored(_numbered(two, pair_numbers).select("number", "left", "right", "n"), "numbered-pairs")
    three = stored(count_pairs(docs, least, word_numbers, pair_numbers).select(
        F.col("left").alias("pair"), F.col("right").alias("third"), F.col("n").alias("a")), "triples")

    first = single.select(F.col("number").alias("left"), "lang", F.col("word").alias("w1"), F.col("n").alias("n1"))
    last = single.select(F.col("number").alias("right"), F.col("word").alias("w2"), F.col("n").alias("n2"))
    pairs = stored(two.join(first, "left").join(last, "right"), "named-pairs")

    third = single.select(F.col("number").alias("third"), F.col("word").alias("w3"), F.col("n").alias("n3"))
    rest = two.select(F.col("number").alias("rest"), F.col("left").alias("right"), F.col("right").alias("third"), F.col("n").alias("n23"))
    triples = stored(three.join(pairs.withColumnRenamed("number", "pair"), "pair").join(rest, ["right", "third"]).join(third, "third"), "named-triples")

    longer = triples.select(F.col("pair").alias("number"), "a").unionByName(triples.select(F.col("rest").alias("number"), "a"))
    longer = longer.groupBy("number").agg(F.max("a").alias("longer"))
    free = pairs.join(longer, "number", "left").where("longer is null or 100 * longer < 50 * n")
    of_two = free.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"),
                         F.col("n2").alias("r"), cohesion("n", "n1", "n2").alias("score"))
    cuts = triples.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", "n", "n1", "n3", "n23",
                          cohesion("a", "n1", "n23").alias("early"), cohesion("a", "n", "n3").alias("late"))
    late = F.col("late") < F.col("early")
    of_three = cuts.select("lang", "phrase", "a", F.when(late, F.col("n")).otherwise(F.col("n1")).alias("l"),
                           F.when(late, F.col("n3")).otherwise(F.col("n23")).alias("r"), F.least("early", "late").alias("score"))
    best = best_by_group(of_two.unionByName(of_three), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def phrases_of_documents(spark, tables_dir: str) -> DataFrame:
    """Fixed phrases of each language in the documents."""
    return phrases(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "text"))
