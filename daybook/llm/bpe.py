"""Byte-pair encoding and decoding of texts with a public byte-level vocabulary.

Encoding is exact without replaying merges. An Aho-Corasick automaton lists
every token that occurs in a piece of text. The encoder takes the longest
token at each place and goes on as long as neighbouring tokens are
compatible, that is, merging would really have left them side by side. If no
token fits, it steps back and takes a shorter one; places from which no way
led on are remembered, so the work stays linear in the length of the piece.

Pieces (a word with the space before it, a number, a run of signs) are found
over the whole Arrow buffer at once, and each distinct piece is encoded once
per worker while it is remembered.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from daybook.llm.textarrays import fingerprints, offsets_of, ragged_index, slices, text_bytes, to_strings

#: Bytes of memory for the pieces a worker remembers; beyond them it starts afresh.
REMEMBERED_BYTES = 24 << 20

#: Pairs of tokens whose compatibility a worker remembers (about 150 bytes each).
REMEMBERED_PAIRS = 1 << 17

#: Bytes of text encoded at once; a longer text is encoded alone.
ENCODED_BYTES = 1 << 20

LETTER, NUMBER, SIGN, SPACE = 1, 2, 3, 4
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _read(path: str) -> tuple[dict, dict[int, bytes], dict[str, int]]:
    """The file's content, the bytes of each token, and the ids of added tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_letters()
    tokens = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
    return spec, tokens, {t["content"]: t["id"] for t in spec["added_tokens"]}


class TokenBytes:
    """The offset table for decoding: token i is ``pool[at[i] : at[i + 1]]``."""

    def __init__(self, tokens: dict[int, bytes], added: dict[str, int]):
        every = tokens | {i: t.encode() for t, i in added.items()}
        size = max(every) + 1
        self.at = offsets_of(np.array([len(every.get(i, b"")) for i in range(size)]))
        self.pool = np.frombuffer(b"".join(every.get(i, b"") for i in range(size)), np.uint8)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    return TokenBytes(*_read(path)[1:])


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level ``tokenizer.json``."""

    def __init__(self, path: str):
        spec, tokens, self.added = _read(path)
        ids = spec["model"]["vocab"]
        self.bytes = TokenBytes(tokens, self.added)
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.merged[a, b] = rank
            if whole not in self.rank:
                self.rank[whole], self.parts[whole] = rank, (a, b)
        self.automaton = ahocorasick.Automaton()
        for i, t in tokens.items():
            self.automaton.add_word(t.decode("latin-1"), (len(t), i))
        self.automaton.make_automaton()
        self.compatible = lru_cache(maxsize=REMEMBERED_PAIRS)(self._compatible)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Undo the latest merges on both sides of the border, one at a time. If
        two parts that met at the border would have merged with each other
        before the merges undone so far took place, the pair can't stand.
        """
        rank, parts, merged = self.rank, self.parts, self.merged
        until = len(merged)  # merges below this rank came before what was undone
        while True:
            rival = merged.get((left, right))
            if rival is not None and rival < until:
                return False
            a, b = rank.get(left, -1), rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            # of two merges with the same rank, the one further left came first
            if b >= a:
                until, right = b + 1, parts[right][0]
            else:
                until, left = a, parts[left][1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens that merging would give for one piece."""
        size = len(piece)
        here: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            here[end - token[0] + 1].append(token)  # shorter tokens end earlier: in order of length
        if here[0] and here[0][-1][0] == size:
            return [here[0][-1][1]]
        out: list[int] = []
        chosen: list[tuple[int, int]] = []  # the place of each token, and its index in the list of that place
        dead = bytearray(size + 1)
        compatible = self.compatible
        at, k = 0, len(here[0]) - 1
        while at < size:
            options = here[at]
            while k >= 0:
                length, token = options[k]
                if not dead[at + length] and (not out or compatible(out[-1], token)):
                    break
                k -= 1
            if k >= 0:
                out.append(token)
                chosen.append((at, k))
                at += length
                k = len(here[at]) - 1 if at < size else -1
            elif out:
                dead[at] = 1
                out.pop()
                at, k = chosen.pop()
                k -= 1
            else:
                raise ValueError("the vocabulary lacks some single bytes")
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other sign, by code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = SPACE
    return out


#: Endings that form a piece of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pieces(data: np.ndarray, offsets: np.ndarray, added: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece starts (one more entry ends the last), and the first piece of each text.

    A piece is a contraction, or a run of letters, numbers or other signs with
    one space before it, or white space up to the last space before a word.
    Strings of added tokens are pieces and border their neighbours like the
    end of a text.
    """
    if len(data) == 0:
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    raw = data.tobytes()
    special = []
    for token in added:
        at = raw.find(token)
        while at >= 0:
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(token), "left"):
                special.append((at, at + len(token)))
                at = raw.find(token, at + len(token))
            else:
                at = raw.find(token, at + 1)
    points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    byte_at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = character_classes()[points]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    for a, b in special:
        border[a] = border[b] = True
    border = np.append(border[byte_at], True)  # a text or an added token starts at this character

    space = kind == SPACE
    start = border[:-1].copy()
    before, now = kind[:-1], kind[1:]
    start[1:] |= (now != before) & ~(space[:-1] & (points[:-1] == 0x20))
    # of white space before a word, the last character stands apart
    start[:-1] |= space[:-1] & ~space[1:] & ~border[1:-1]
    start[1:] |= space[1:] & ~space[:-1]
    for i in np.flatnonzero((points == 0x27) & start):
        for ending in CONTRACTIONS:
            end = i + 1 + len(ending)
            if end <= len(points) and not border[i + 1:end].any() and bytes(points[i + 1:end].astype(np.uint8)) == ending.encode() and points[i + 1:end].max() < 128:
                start[i + 1:end] = False
                if end < len(points):
                    start[end] = True
                break
    starts = byte_at[start]
    if special:
        inside = np.zeros(len(data) + 1, bool)
        for a, b in special:
            inside[a + 1:b] = True
        starts = starts[~inside[starts]]
    return np.append(starts, len(data)), np.searchsorted(starts, offsets)


class BatchEncoder:
    """Encodes many texts at once and remembers the tokens of pieces it has met.

    ``encode_piece`` gives the ids of one piece of text (bytes).
    """

    def __init__(self, encode_piece, added: dict[str, int]):
        self.encode_piece = encode_piece
        self.added = {t.encode(): i for t, i in added.items()}
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted fingerprints of pieces
        self.slot = np.zeros(0, np.int64)
        self.at = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, prints: np.ndarray, texts: list[bytes]) -> None:
        found = [[self.added[t]] if t in self.added else self.encode_piece(t) for t in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))
        slots = np.arange(len(self.at) - 1, len(self.at) - 1 + len(found))
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, flat])
        known = np.concatenate([self.known, prints])
        order = np.argsort(known, kind="stable")
        self.known, self.slot = known[order], np.concatenate([self.slot, slots])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts."""
        starts, first = pieces(data, offsets, list(self.added))
        code, distinct = pd.factorize(fingerprints(data, starts[:-1], starts[1:]))
        if self.known.nbytes + self.slot.nbytes + self.at.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(place, len(self.known) - 1)] != distinct
        if new.any():
            example = np.zeros(len(distinct), np.int64)
            example[code[::-1]] = np.arange(len(code))[::-1]
            raw = data.tobytes()
            self.learn(distinct[new], [raw[starts[i]:starts[i + 1]] for i in example[new]])
            place = np.searchsorted(self.known, distinct)
        slot = self.slot[place][code] if len(distinct) else np.zeros(0, np.int64)
        lengths = self.at[slot + 1] - self.at[slot]
        ids = self.ids[ragged_index(self.at[slot], lengths)]
        return ids, offsets_of(lengths)[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> BatchEncoder:
    v = vocabulary(path)
    return BatchEncoder(v.encode_piece, v.added)


def decode(v: TokenBytes, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of runs of ids, by looking up each token's bytes in the offset table.

    Bytes that are no valid UTF-8 become replacement characters; ids outside
    the vocabulary give nothing.
    """
    ids = np.where((ids >= 0) & (ids < len(v.at) - 1), ids, 0) if len(ids) and (ids.min() < 0 or ids.max() >= len(v.at) - 1) else ids
    lengths = v.at[ids + 1] - v.at[ids]
    data = v.pool[ragged_index(v.at[ids], lengths)]
    ends = offsets_of(lengths)[offsets]
    inner = ends[ends < len(data)]
    try:
        if (data[inner] & 0xC0 == 0x80).any():
            raise ValueError("a text starts within a character")
        data.tobytes().decode("utf-8")
    except ValueError:
        raw = data.tobytes()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.large_string())
    return to_strings(data, ends)


def encode_texts(docs: DataFrame, vocabulary_path: str | None = None, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str | None = None) -> DataFrame:
    """Replace the text column by the ids of its tokens (array of int).

    Gives the ids that merging by rank gives; strings of added tokens in a text
    count as those tokens. A null or empty text has an empty array. All other
    columns stay; one already named ``ids_col`` is replaced.

    With ``decoded_col``, the ids are decoded again in the same step, so each
    task keeps a single worker; a column of that name is replaced.
    """
    path = vocabulary_path or default_vocabulary()
    new = [ids_col] if decoded_col is None else [ids_col, decoded_col]
    kept = [c for c in docs.columns if c not in (text_col, *new)]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias(ids_col))

    def run(batches):
        enc = encoder(path)
        for part in slices(batches, ids_col, ENCODED_BYTES):
            ids, at = enc.encode(*text_bytes(part.column(ids_col)))
            out = [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))]
            if decoded_col is not None:
                out.append(decode(vocabulary(path).bytes, ids, at).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=[*kept, *new])

    schema = StructType([*rows.schema.fields[:-1], StructField(ids_col, ArrayType(IntegerType(), True))])
    if decoded_col is not None:
        schema = schema.add(decoded_col, StringType())
    return rows.mapInArrow(run, schema)


def decode_ids(rows: DataFrame, vocabulary_path: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of each array of ids, special tokens included. A null array gives an empty text.

    All columns stay; one already named ``text_col`` is replaced.
    """
    path = vocabulary_path or default_vocabulary()
    kept = [c for c in rows.columns if c != text_col]
    rows = rows.select(*[F.col(f"`{c}`") for c in kept])
    where = kept.index(ids_col)

    def run(batches):
        v = token_bytes(path)
        for part in batches:
            column = part.column(where)
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = column.flatten().fill_null(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*part.columns, decode(v, ids, offsets_of(lengths)).cast(pa.string())],
                                             names=[*part.schema.names, text_col])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(text_col, StringType())]))


def token_round_trip(spark, tables_dir: str) -> DataFrame:
    """Encodes every document and decodes its ids again; digests of both show whether anything was lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, decoded_col="text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
