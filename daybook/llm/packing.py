"""Packing documents into training sequences of a fixed number of tokens.

A document is cut into whole windows and a rest. Rests are packed by their
histogram: combinations of up to three lengths that fill a window are listed,
non-negative least squares finds how often to use each so that together they
use up the histogram, the counts are rounded down, and what is left is packed
greedily, longest first. Windows that stay too empty are emptied into one run
of tokens, which is cut at window ends.

Each task packs its own documents, a few million tokens at a time. No token is
shuffled, and memory stays bounded however large the input is.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from daybook.llm.bpe import BatchEncoder, default_vocabulary
from daybook.llm.textarrays import offsets_of, ragged_index, slices, text_bytes

WINDOW = 2048
#: Follows every document.
END_ID = 1
#: Rests are grouped by length in steps of this many tokens to fit the histogram.
STEP = 16
#: Tokens packed together.
LOT_TOKENS = 6_000_000
#: Windows less full than this are cut anew.
LEAST_FILL = 0.985


@lru_cache(maxsize=1)
def combinations_filling(units: int) -> np.ndarray:
    """Every combination of two or three lengths (in units, at least 1) that fills a window: one column each, with the count of each length."""
    found = [(a, units - a) for a in range(1, units // 2 + 1)]
    found += [(a, b, units - a - b) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    table = np.zeros((units + 1, len(found)))
    for k, lengths in enumerate(found):
        for x in lengths:
            table[x, k] += 1
    return table


def least_squares(a: np.ndarray, b: np.ndarray, most_steps: int = 400) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(most_steps):
        pull = a.T @ (b - a @ x)
        pull[active] = 0
        k = int(pull.argmax())
        if pull[k] <= 1e-6 * max(b.max(), 1):
            break
        active[k] = True
        while True:
            s = np.zeros_like(x)
            s[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (s <= 1e-12)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - s[low], 1e-300)).min()
            x += step * (s - x)
            active &= x > 1e-9
            x[~active] = 0
        x = s
    return x


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """How to pack pieces, given how many there are of each length in units: lengths of one window, and how many such windows."""
    left, units = counts.copy(), len(counts) - 1
    out: list[tuple[list[int], int]] = []

    def use(lengths: list[int], wanted: int) -> None:
        kinds, times = np.unique(lengths, return_counts=True)
        n = min(wanted, int((left[kinds] // times).min()))
        if n > 0:
            left[kinds] -= n * times
            out.append((lengths, n))

    table = combinations_filling(units)
    repeats = least_squares(table[1:], counts[1:].astype(float))
    for k in np.argsort(-repeats):
        if repeats[k] < 1:
            break
        use(np.repeat(np.arange(units + 1), table[:, k].astype(int)).tolist(), int(repeats[k]))
    while left.any():
        lengths, room, available = [], units, left.copy()
        while room:
            fits = np.flatnonzero(available[:room + 1])
            if not len(fits):
                break
            x = int(fits[-1])
            n = min(int(available[x]), room // x)
            lengths += [x] * n
            available[x] -= n
            room -= n * x
        use(lengths, int(left.max()))
    return out


def pack(sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pack documents of the given numbers of tokens.

    Returns for every piece: its document, where it starts there, its length,
    its sequence, and where it starts in the sequence.
    """
    whole, rest = sizes // WINDOW, sizes % WINDOW
    full_doc = np.repeat(np.arange(len(sizes)), whole)
    full_start = ragged_index(np.zeros(len(sizes), np.int64), whole) * WINDOW
    tails = np.flatnonzero(rest)
    unit = -(-rest[tails] // STEP)
    order = tails[np.argsort(unit, kind="stable")]
    counts = np.bincount(unit, minlength=WINDOW // STEP + 1)
    taken = offsets_of(counts)[:-1].copy()
    docs, windows, slots, n_windows = [], [], [], 0
    for lengths, n in plan(counts):
        for slot, x in enumerate(lengths):
            docs.append(order[taken[x]:taken[x] + n])
            taken[x] += n
            windows.append(np.arange(n_windows, n_windows + n))
            slots.append(np.full(n, slot))
        n_windows += n
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    doc, window, slot = join(docs), join(windows), join(slots)
    by_window = np.lexsort((slot, window))
    doc, window = doc[by_window], window[by_window]
    length, start = rest[doc], whole[doc] * WINDOW
    # what lies in windows that are too empty becomes one run of tokens, cut at window ends
    fill = np.bincount(window, length, n_windows)
    loose = fill[window] < LEAST_FILL * WINDOW if n_windows else np.zeros(0, bool)
    run_doc, run_start, run_length = doc[loose], start[loose], length[loose]
    at = offsets_of(run_length)
    cuts = np.union1d(at, np.arange(0, at[-1], WINDOW))
    piece = np.searchsorted(at, cuts[:-1], "right") - 1
    doc, start, length, window = doc[~loose], start[~loose], length[~loose], window[~loose]
    number = np.unique(window, return_inverse=True)[1] if len(window) else window
    packed = int(number.max()) + 1 if len(number) else 0
    first = np.searchsorted(number, number)
    before = offsets_of(length)
    return (np.concatenate([full_doc, doc, run_doc[piece]]),
            np.concatenate([full_start, start, run_start[piece] + cuts[:-1] - at[piece]]),
            np.concatenate([np.full(len(full_doc), WINDOW), length, np.diff(cuts)]),
            np.concatenate([np.arange(len(full_doc)), len(full_doc) + number, len(full_doc) + packed + cuts[:-1] // WINDOW]),
            np.concatenate([np.zeros(len(full_doc), np.int64), before[:-1] - before[first], cuts[:-1] % WINDOW]))


@lru_cache(maxsize=2)
def _encoder(path: str) -> BatchEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    return BatchEncoder(lambda piece: tokenizer.encode(piece.decode("utf-8"), add_special_tokens=False).ids,
                        {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()})


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their places in training sequences.

    Columns: the id; ``start`` and ``length`` of the piece in its document's
    tokens; ``token_ids`` (little-endian unsigned 32-bit); ``doc_tokens``, with
    the end mark; ``sequence_id``; ``offset`` in the sequence. A sequence is
    filled from 0 without gaps and padded to the window by its reader. A null
    or empty text is its end mark alone; rows with equal ids are packed each.
    """
    path = vocabulary_path or default_vocabulary()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = StructType([StructField(id_col, rows.schema["id"].dataType), *(StructField(n, LongType()) for n in ("start", "length")),
                         StructField("token_ids", BinaryType()), *(StructField(n, LongType()) for n in ("doc_tokens", "sequence_id", "offset"))])

    def lots(batches):
        ids, tokens, sizes, total = [], [], [], 0
        for part in slices(batches, "text"):
            found, at = _encoder(path).encode(*text_bytes(part.column("text")))
            size = np.diff(at)
            marked = np.full(len(found) + len(size), END_ID, np.uint32)
            marked[np.arange(len(found)) + np.repeat(np.arange(len(size)), size)] = found
            ids.append(part.column("id"))
            tokens.append(marked)
            sizes.append(size + 1)
            total += len(marked)
            if total >= LOT_TOKENS:
                yield pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(sizes)
                ids, tokens, sizes, total = [], [], [], 0
        if total:
            yield pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(sizes)

    def run(batches):
        next_sequence = TaskContext.get().partitionId() << 36
        for ids, tokens, sizes in lots(batches):
            doc, start, length, sequence, offset = pack(sizes)
            at = offsets_of(sizes)[doc] + start
            data = tokens[ragged_index(at, length)]
            ends = offsets_of(length * 4)
            for a in range(0, len(doc), 2000):
                b = min(a + 2000, len(doc))
                column = pa.Array.from_buffers(pa.binary(), b - a, [
                    None, pa.py_buffer((ends[a:b + 1] - ends[a]).astype(np.int32)), pa.py_buffer(data[ends[a] // 4:ends[b] // 4].tobytes())])
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(doc[a:b])), pa.array(start[a:b]), pa.array(length[a:b]), column,
                    pa.array(sizes[doc[a:b]]), pa.array(next_sequence + sequence[a:b]), pa.array(offset[a:b])], names=schema.names)
            next_sequence += int(sequence.max()) + 1

    return rows.mapInArrow(run, schema)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences; a checksum stands for the tokens of each piece."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
