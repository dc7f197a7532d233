"""Exact duplicates, found with two passes over a counting Bloom filter.

The first pass notes for every text which cells of the filter its digest
falls into, and keeps the cells met more than once. The second pass looks
every digest up: a text whose cells are not all marked is the only one of its
kind and passes straight through. Only the others are shuffled and compared
by their full SHA-256 digest, so a wrong guess of the filter costs a little
work and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.stored import stored

#: The filter has about this many cells per row, up to the largest size: 2^28 cells are 32 MB once
#: broadcast. Beyond some 16 million rows it fills up, and more of the (narrow) rows are shuffled.
CELLS_PER_ROW = 16
MOST_CELLS = 1 << 28
SEGMENT = 1 << 20


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("binary"), F.lit(b"")), 256))


def cells_of(digests: pd.Series, cells: int) -> np.ndarray:
    """The two cells of each digest, one row per digest."""
    raw = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)
    return (raw[:, :2] % np.uint64(cells)).astype(np.int64)


def repeat_filter(digests: DataFrame, column: str) -> tuple[int, bytes]:
    """Cells that more than one row falls into: their number, and one bit for each.

    Each task sends the cells it met once or more often as sorted numbers, by
    segment of the filter; the segments are merged on the executors, and only
    their bits, of bounded size, reach the driver.
    """
    rows = digests.count()
    cells = SEGMENT
    while cells < min(rows * CELLS_PER_ROW, MOST_CELLS):
        cells *= 2

    def note(batches):
        for batch in batches:
            at = cells_of(batch[column], cells)
            # a digest whose cells coincide counts once in its cell
            flat = np.concatenate([at[:, 0], at[at[:, 0] != at[:, 1], 1]])
            cell, times = np.unique(flat, return_counts=True)
            coded = cell % SEGMENT * 2 + (times > 1)
            cut = np.flatnonzero(np.diff(cell // SEGMENT, prepend=-1))
            yield pd.DataFrame({
                "segment": cell[cut] // SEGMENT,
                "met": [x.astype(np.int32).tobytes() for x in np.split(coded, cut[1:])] if len(cut) else []})

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again = np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
        for part in parts:
            for met in part["met"]:
                coded = np.frombuffer(met, np.int32)
                cell = coded >> 1
                again[cell[(coded & 1 == 1) | seen[cell]]] = True
                seen[cell] = True
        yield pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(again).tobytes()]})

    noted = digests.select(column).mapInPandas(note, "segment long, met binary")
    merged = noted.groupBy("segment").applyInPandas(merge, "segment long, bits binary")
    bits = bytearray(cells // 8)
    for segment, part in merged.toLocalIterator():
        bits[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = part
    return cells, bytes(bits)


def maybe_repeated(df: DataFrame, column: str, found: tuple[int, bytes]) -> Column:
    """Whether another row may have the same digest; never false for a row that has a copy."""
    cells, bits = found
    shared = df.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def look(digests: pd.Series) -> pd.Series:
        at = cells_of(digests, cells)
        bit = np.frombuffer(shared.value, np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
        return pd.Series(bit.all(axis=1))

    return look(F.col(column))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns: the id; ``keep_id``, the largest id of the group (null is smallest);
    ``group_size``; ``kept``; ``text_sha256``. Of rows that share the largest
    id too, exactly one is kept. A null text equals an empty one.
    """
    rows = stored(docs.select(
        F.col(f"`{id_col}`").alias("id"), digest(F.col(f"`{text_col}`")).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "digests")
    looked = stored(rows.withColumn("repeated", maybe_repeated(rows, "digest", repeat_filter(rows, "digest"))), "looked-up")
    repeated = looked.where("repeated")
    groups = stored(repeated.groupBy("digest").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    alone = looked.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    together = repeated.join(groups, "digest").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    return alone.unionByName(together).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, the one with the largest id.

    All columns stay as they are. Rows the filter shows to be alone aren't
    shuffled; of the others, each task first keeps its own best row per group.
    """
    rows = docs.select(F.struct(F.col(f"`{id_col}`").alias("id"), F.monotonically_increasing_id().alias("row")).alias("place"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       digest(F.col(f"`{text_col}`")).alias("digest"))
    found = repeat_filter(stored(rows.select("digest"), "digests"), "digest")
    looked = rows.withColumn("repeated", maybe_repeated(rows, "digest", found))
    best = looked.where("repeated").groupBy("digest").agg(F.max_by("doc", "place").alias("doc"))
    return looked.where("not repeated").select("doc.*").unionByName(best.select("doc.*"))


def exact_copies_of_documents(spark, tables_dir: str) -> DataFrame:
    """Groups of documents with exactly the same text, and the newest one of each that stays."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
