"""Passages that occur in several documents, removed from all but the first.

Every run of words that could start a repeat is a suffix of its document, cut
off at the length of the shortest repeat that counts. All of them
together are too many for one machine, so they are split by prefix: suffixes that
start with a rare word share one group, those that start with a frequent one are
split further by their next words, and in the end by all of them, until every
group fits a worker's memory. Within a group, suffixes are told apart by a
fingerprint of their words instead of a tree over the words themselves, which
would have to be sent along with each suffix. Suffixes with one fingerprint form
a node; if its leaves lie in several documents, it is a repeat.

Each task first resolves its own documents and passes on one leaf per node, so a
passage that millions of documents share reaches its group once per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from daybook.llm.textarrays import fingerprints, mix, offsets_of, ragged_index, slices, text_bytes, to_strings, windows, words

#: Words of the shortest passage that counts as a repeat.
WINDOW = 13
#: Suffixes that a worker holds at once: about 100 MB.
GROUP_SUFFIXES = 2_000_000
#: Suffixes that a task resolves among its own documents before passing them on.
BLOCK_SUFFIXES = 1_000_000
#: Prefix lengths in words, and the hash values by which prefixes of one length are told apart.
PREFIXES = (1, 2, 4)
PREFIX_VALUES = 4096
#: Order of a row without id: after all others.
LAST = (1 << 63) - 1


def suffixes(data: np.ndarray, offsets: np.ndarray, length: int):
    """All suffixes of at least ``length`` words: path fingerprint, first word within the text, first suffix of each text, and hashed prefixes."""
    starts, ends, first = words(data, offsets)
    prints = fingerprints(data, starts, ends)
    path, at, first_path = windows(prints, first, length)
    prefix = []
    for n in PREFIXES:
        n = min(n, length)
        rolled = np.zeros(len(at), np.uint64)
        for k in range(n):
            rolled = mix(rolled + prints[at + k])
        prefix.append((rolled % np.uint64(PREFIX_VALUES)).astype(np.int32))
    return path, at - np.repeat(first[:-1], np.diff(first_path)), first_path, prefix


def deal_prefixes(counts: np.ndarray, least_groups: int) -> tuple[int, list[np.ndarray], np.ndarray]:
    """Groups for prefixes, given how many suffixes have each prefix value of each length.

    Returns the number of groups; for each prefix length the group of each value,
    or -1 where the next length decides; and among how many groups, from that one
    on, suffixes with a value of the last length are dealt by all their words.
    """
    groups = max(least_groups, -(-int(counts[0].sum()) // GROUP_SUFFIXES))
    largest = counts[0].sum() / groups / 8
    load = np.zeros(groups)
    tables, shared = [], np.ones(counts.shape[1], np.int64)
    for level, n in enumerate(counts):
        table = np.full(counts.shape[1], -1, np.int32)
        last = level == len(counts) - 1
        for value in np.argsort(-n):
            if last and n[value] > GROUP_SUFFIXES // 2:
                table[value], shared[value] = groups, -(-int(n[value]) // (GROUP_SUFFIXES // 2))
                groups += int(shared[value])
            elif last or n[value] <= largest:
                table[value] = load.argmin()
                load[table[value]] += n[value]
        tables.append(table)
        if not (table < 0).any():
            break
    return groups, tables, shared


def prefix_groups(docs: DataFrame, length: int) -> tuple[int, list[np.ndarray], np.ndarray]:
    """Deal prefixes to groups of a size that fits memory (see ``deal_prefixes``).

    All suffixes are counted; the driver gets one count per length and value.
    """
    def count(batches):
        total = np.zeros((len(PREFIXES), PREFIX_VALUES), np.int64)
        for part in slices(batches, "text"):
            for k, value in enumerate(suffixes(*text_bytes(part.column("text")), length)[3]):
                total[k] += np.bincount(value, minlength=PREFIX_VALUES)
        level, value = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(value), pa.array(total[level, value])], names=["level", "value", "n"])

    counts = np.zeros((len(PREFIXES), PREFIX_VALUES), np.int64)
    found = docs.select("text").mapInArrow(count, "level long, value long, n long").groupBy("level", "value").agg(F.sum("n").alias("n"))
    for r in found.collect():
        counts[r["level"], r["value"]] = r["n"]
    return deal_prefixes(counts, docs.sparkSession.sparkContext.defaultParallelism)


def narrow(values: np.ndarray) -> bytes:
    """Small integers with equal bytes side by side, so that the shuffle's compression finds the zeros."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def widen(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


#: Leaves of one block of documents, numbered through the block: of each document its id and number of leaves, the
#: leaves and their paths. A row without paths describes the whole block and the repeats found within it.
LEAVES = pa.schema([("grp", pa.int32()), ("block", pa.int64()), *((n, pa.binary()) for n in ("ids", "texts", "counts", "leaves", "paths"))])
LEAVES_SQL = "grp int, block long, ids binary, texts binary, counts binary, leaves binary, paths binary"


def send_leaves(docs: DataFrame, tables: list[np.ndarray], shared: np.ndarray, length: int) -> DataFrame:
    """Leaves by group, after each task has resolved its own documents block by block."""
    def read(part: pa.RecordBatch):
        path, _, first, prefix = suffixes(*text_bytes(part.column("text")), length)
        group = tables[0][prefix[0]]
        for table, value in zip(tables[1:], prefix[1:]):
            group = np.where(group < 0, table[value], group)
        if len(tables) == len(PREFIXES):
            among = np.where(group == tables[-1][prefix[-1]], shared[prefix[-1]], 1)  # one group but for the largest prefixes
            group = (group + (path % among.astype(np.uint64)).astype(np.int32)).astype(np.int32)
        return part.column("id").to_numpy(), part.column("hash").to_numpy(), np.diff(first), path, group

    def resolve(block: int, parts):
        ids, texts, n, path, group = (np.concatenate(x) for x in zip(*parts))
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), n)
        order = np.argsort(path, kind="stable")
        node = np.flatnonzero(np.diff(path[order], prepend=~path[order[:1]]) != 0)
        own = ids[doc[order]]
        repeated = own > np.repeat(np.minimum.reduceat(own, node), np.diff(np.append(node, len(order))))
        # of the leaves in the first document, one is enough: the others have the same path
        again = np.zeros(len(order), bool)
        again[1:] = doc[order[1:]] == doc[order[:-1]]
        again[node] = False
        yield {"grp": int(group[0]), "block": block, "ids": narrow(ids), "texts": texts.tobytes(), "counts": narrow(n),
               "leaves": narrow(np.diff(np.sort(order[repeated]), prepend=0))}
        leaf = np.sort(order[~repeated & ~again])
        leaf = leaf[np.argsort(group[leaf], kind="stable")]
        cuts = np.flatnonzero(np.diff(group[leaf], prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(leaf))):
            k = leaf[a:b]
            some, counts = np.unique(doc[k], return_counts=True)
            yield {"grp": int(group[k[0]]), "block": block, "ids": narrow(ids[some]), "counts": narrow(counts),
                   "leaves": narrow(np.diff(k, prepend=0)), "paths": path[k].tobytes()}

    def run(batches):
        block, parts, total = TaskContext.get().partitionId() << 32, [], 0
        for part in slices(batches, "text"):
            parts.append(read(part))
            total += len(parts[-1][3])
            if total >= BLOCK_SUFFIXES:
                for row in resolve(block, parts):
                    yield pa.RecordBatch.from_pylist([row], LEAVES)
                block, parts, total = block + 1, [], 0
        if total:
            for row in resolve(block, parts):
                yield pa.RecordBatch.from_pylist([row], LEAVES)

    return docs.mapInArrow(run, LEAVES_SQL)


def find_repeats(leaves: DataFrame, groups: int) -> DataFrame:
    """Where repeats start, by document: ``id``, ``hash`` and ``starts``, from nodes whose leaves lie in several documents."""
    def compare(batches):
        blocks, ids, numbers, paths = [], [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["paths"] is None:
                    yield pa.RecordBatch.from_pylist([row], LEAVES)
                else:
                    ids.append(np.repeat(widen(row["ids"]), widen(row["counts"])))
                    numbers.append(np.cumsum(widen(row["leaves"])).astype(np.int32))
                    paths.append(np.frombuffer(row["paths"], np.uint64))
                    blocks.append((row["block"], len(paths[-1])))
        if not blocks:
            return
        own, path = np.concatenate(ids), np.concatenate(paths)
        del ids, paths
        order = np.argsort(path)
        node = np.flatnonzero(np.diff(path[order], prepend=~path[order[:1]]) != 0)
        own = own[order]
        repeated = np.zeros(len(order), bool)
        repeated[order] = own > np.repeat(np.minimum.reduceat(own, node), np.diff(np.append(node, len(order))))
        at = 0
        for (block, n), number in zip(blocks, numbers):
            found = number[repeated[at:at + n]]
            at += n
            if len(found):
                yield pa.RecordBatch.from_pylist([{"block": block, "leaves": narrow(np.diff(found, prepend=0))}], LEAVES)

    def by_document(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        about = rows[rows["ids"].notna()].iloc[0]
        ids, first = widen(about["ids"]), offsets_of(widen(about["counts"]))
        found = np.sort(np.concatenate([np.cumsum(widen(x)) for x in rows["leaves"]]))
        at = np.searchsorted(found, first)
        some = np.flatnonzero(np.diff(at))
        return pd.DataFrame({"id": ids[some], "hash": np.frombuffer(about["texts"], np.int64)[some],
                             "starts": [(found[at[k]:at[k + 1]] - first[k]).astype(np.int32).tobytes() for k in some]})

    found = leaves.repartitionById(groups, F.col("grp")).mapInArrow(compare, LEAVES_SQL)
    return found.drop("grp", "paths").groupBy("block").applyInPandas(by_document, "id long, hash long, starts binary")


def _keep_first(data, offsets, starts: list, length: int):
    """Drop the words of repeats: number of words, of dropped ones, and the rest of each text joined by single spaces."""
    begin, end, first = words(data, offsets)
    covered = np.zeros(len(begin) + 1, np.int64)
    texts = [k for k, s in enumerate(starts) if s]
    if texts:
        path, at, first_path = windows(fingerprints(data, begin, end), first, length)
        text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first_path))
        named = path ^ mix(text + np.uint64(1))
        known = np.concatenate([named[first_path[k] + np.frombuffer(b"".join(starts[k]), np.int32)] for k in texts])
        hit = at[np.isin(named, known)]  # a text's own copies of a repeat go too
        np.add.at(covered, hit, 1)
        np.add.at(covered, hit + length, -1)
    gone = np.cumsum(covered)[:-1] > 0
    n_words = np.diff(first)
    removed = np.diff(offsets_of(gone)[first])
    kept = np.flatnonzero(~gone)
    size = end[kept] - begin[kept] + 1  # with the space after it
    out = data[np.minimum(ragged_index(begin[kept], size), max(len(data) - 1, 0))]
    stop = np.cumsum(size)
    out[stop - 1] = 32
    # no space after the last word of a text
    per_text = n_words - removed
    last = np.cumsum(per_text)[per_text > 0] - 1
    solid = np.ones(len(out), bool)
    solid[stop[last] - 1] = False
    ends = offsets_of(size)[offsets_of(per_text)] - np.cumsum(np.append(0, per_text > 0))
    return n_words, removed, to_strings(out[solid], ends)


def _cleaned(docs: DataFrame, carried: list[str], length: int, id_col: str, text_col: str) -> DataFrame:
    """``doc``, a struct of the carried columns; ``n_words``, ``n_removed`` and ``kept_text``."""
    rows = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("hash"),
                       F.col(f"`{text_col}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"))
    groups, tables, shared = prefix_groups(rows, length)
    found = find_repeats(send_leaves(rows.select("id", "hash", "text"), tables, shared, length), groups)
    by_doc = found.groupBy("id", "hash").agg(F.collect_list("starts").alias("starts"))

    def run(batches):
        for part in slices(batches, "text"):
            n, removed, kept = _keep_first(*text_bytes(part.column("text")), part.column("starts").to_pylist(), length)
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(n), pa.array(removed), kept.cast(pa.string())],
                                             names=["doc", "n_words", "n_removed", "kept_text"])

    schema = StructType([rows.schema["doc"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    return rows.join(by_doc, ["id", "hash"], "left").select("text", "starts", "doc").mapInArrow(run, schema)


def without_repeats(docs: DataFrame, length: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document once passages that an earlier document holds too are gone.

    Words stand between ASCII white space. Every run of ``length`` words that
    also starts in a document with a smaller id is dropped; runs are judged on
    the given texts, not on what is left. Columns: the id; ``n_words``;
    ``n_removed``; ``kept_text``, the other words joined by single spaces. Ids
    are integers; a row without one comes after all others, and rows with
    equal ids leave each other alone. A null text has no words.
    """
    return _cleaned(docs, [id_col], length, id_col, text_col).select("doc.*", "n_words", "n_removed", "kept_text")


def remove_repeats(docs: DataFrame, length: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same documents, all columns included, with such passages cut out of their texts.

    A text without repeats stays exactly as it is; the words left of any other are joined by single spaces.
    """
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("doc")[text_col]).alias(text_col)
    return _cleaned(docs, docs.columns, length, id_col, text_col).select(*[text if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
