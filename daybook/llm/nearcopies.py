"""Near duplicates: texts whose multisets of five-word runs overlap by 0.8 or more.

1. Every text gets a weighted signature; texts with equal multisets collapse into
   one node, however many there are.
2. Signatures are cut into bands. Nodes that share a band are candidates, and
   chains of candidates are families. Every link lies within one family.
3. Each family has a hub, the node that shares most bands with others. All others
   are compared with the hub exactly; most of a large family ends here.
4. What isn't linked to its hub is compared with the texts it shares a band with, a
   pair in its first common band only. Large bands are dealt out in blocks of bounded
   size. Signatures rule out pairs that are far apart; others are compared exactly
   unless they are known to be connected.
5. Connected links form the classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.baghash import bands, shingles, signatures
from daybook.llm.components import connected_components
from daybook.llm.stored import stored
from daybook.llm.textarrays import mix, slices, text_bytes

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
#: A pair with an overlap of 0.8 shares one of 21 bands of 6 entries with a chance of 0.998.
BAND_ROWS, BANDS = 6, 21
#: Texts of one band in a block; a task compares two blocks.
BLOCK = 500
#: Pairs whose signatures agree on less than this share are not compared: 4 standard deviations below 0.8.
LEAST_AGREEMENT = 0.65


def _signed(rows: DataFrame) -> DataFrame:
    """``node``, a 128-bit ``digest`` of the multiset, and its ``bands`` (none for a text without words)."""
    def run(batches):
        for part in slices(batches, "text"):
            prints, counts, first = shingles(*text_bytes(part.column("text")), SHINGLE_WORDS)
            entries = mix(prints * np.uint64(0x9E3779B97F4A7C15) + counts.astype(np.uint64))
            digest = np.zeros((len(first) - 1, 2), np.uint64)
            for k, values in enumerate((entries, mix(entries + np.uint64(11)))):
                total = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(values, out=total[1:])
                digest[:, k] = total[first[1:]] - total[first[:-1]]
            some = np.diff(first) > 0
            band = bands(signatures(prints, counts, first, BANDS * BAND_ROWS), BAND_ROWS).view(np.int64)
            at = np.concatenate([[0], np.cumsum(some * BANDS)])
            yield pa.RecordBatch.from_arrays([
                part.column("node"), pa.array([d.tobytes() for d in digest], pa.binary()),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(band[some].ravel()))], names=["node", "digest", "bands"])

    return rows.mapInArrow(run, "node long, digest binary, bands array<long>")


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared occurrences of two multisets (sorted elements and counts), as a share of all."""
    at = np.minimum(np.searchsorted(b[0], a[0]), max(len(b[0]) - 1, 0))
    same = b[0][at] == a[0] if len(b[0]) else np.zeros(len(a[0]), bool)
    shared = np.minimum(a[1][same], b[1][at[same]]).sum()
    return shared / max(a[1].sum() + b[1].sum() - shared, 1)


def _bags(column: pa.Array):
    prints, counts, first = shingles(*text_bytes(column), SHINGLE_WORDS)
    return prints, counts, first, [(prints[a:b], counts[a:b]) for a, b in zip(first, first[1:])]


def _linked_to_hub(members: DataFrame) -> DataFrame:
    """Add whether ``text`` and ``hub_text`` overlap enough, and drop the hub's text."""
    def run(batches):
        for part in slices(batches, "text"):
            own = _bags(part.column("text"))[3]
            hubs, at = part.column("hub_text").dictionary_encode().dictionary, part.column("hub_text").dictionary_encode().indices.to_pylist()
            hub = _bags(hubs)[3]
            near = [overlap(x, hub[k]) >= LEAST_OVERLAP for x, k in zip(own, at)]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in ("family", "hub", "node", "text")), pa.array(near, pa.bool_())],
                                             names=["family", "hub", "node", "text", "linked"])

    return members.select("family", "hub", "node", "text", "hub_text").mapInArrow(run, "family long, hub long, node long, text string, linked boolean")


def _compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of two blocks of a band, or within one; enough of them to connect what is near."""
    prints, counts, first, bags = _bags(pa.array(frame["text"], pa.large_string()))
    signed = signatures(prints, counts, first, BANDS * BAND_ROWS)
    band = bands(signed, BAND_ROWS).view(np.int64)
    sign = (signed.view(np.uint64) >> np.uint64(20)).astype(np.uint32)
    node, block = frame["node"].to_numpy(), frame["block"].to_numpy()
    shared, one, other = key
    earlier = band[:, :int((band[0] == shared).argmax())]  # pairs that share one of these meet there
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
    # texts already known to be connected share a number, as all that are linked to the hub do
    group = np.where(frame["linked"].to_numpy(bool), -1, np.arange(len(frame)))

    def near(k: int, others: np.ndarray):
        others = others[~(earlier[others] == earlier[k]).any(axis=1)]
        agree = (sign[others] == sign[k]).mean(axis=1)
        best = np.argsort(-agree, kind="stable")
        return others[best[agree[best] >= LEAST_AGREEMENT]]

    found = []
    for n, k in enumerate(left):
        for i in near(k, left[:n] if one == other else right):
            if group[i] != group[k] and overlap(bags[k], bags[i]) >= LEAST_OVERLAP:
                found.append((node[k], node[i]))
                group[group == group[k]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _in_blocks(sharing: DataFrame) -> DataFrame:
    """Nodes of bands with ``loose`` ones, copied to every pair of blocks (``one``, ``other``) they are compared in.

    Loose texts fill the first blocks of a band, those linked to their hub the
    rest. Every pair of blocks meets but those of linked texts only.
    """
    sizes = stored(sharing.groupBy("band").agg(F.count_if("linked").alias("members"), F.count_if(~F.col("linked")).alias("loose"))
                   .where("loose > 0 and loose + members > 1"), "sizes")
    blocks = sizes.select("band", F.ceil(F.col("loose") / BLOCK).cast("int").alias("l"), F.ceil(F.col("members") / BLOCK).cast("int").alias("m"))
    rows = sharing.join(blocks, "band").withColumn("block", F.when(
        F.col("linked"), F.col("l") + F.pmod(F.xxhash64("node"), F.col("m"))).otherwise(F.pmod(F.xxhash64("node"), F.col("l"))).cast("int"))
    met = F.explode(F.sequence(F.lit(0), F.when(F.col("linked"), F.col("l")).otherwise(F.col("l") + F.col("m")) - 1))
    return rows.withColumn("met", met).select(
        "band", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("other"), "block", "node", "linked")


def _node(id_col: str, text_col: str):
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``node``, ``class_id``, ``class_size`` and ``kept`` of every document."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), _node(id_col, text_col).alias("node"), F.col(f"`{text_col}`").alias("text"))
    signed = stored(_signed(rows.select("node", "text")), "signed")
    nodes = stored(signed.groupBy("digest").agg(F.min_by("bands", "node").alias("bands"), F.min("node").alias("first")), "nodes")

    banded = nodes.select("first", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("first").alias("lead"), F.count("*").alias("n")).where("n > 1"), "bands")
    candidates = stored(banded.join(shared, "band").groupBy("first", "lead").agg(F.sum("n").alias("n")), "candidates")
    families = connected_components(candidates.select(F.col("first").alias("a"), F.col("lead").alias("b")))
    ranked = candidates.groupBy("first").agg(F.sum("n").alias("n")).join(families.withColumnRenamed("node", "first"), "first")
    hubs = ranked.groupBy("root").agg(F.max(F.struct("n", "first"))["first"].alias("hub"))
    # both sides grow with the data, so neither is broadcast
    texts = rows.select("node", "text").join(families.hint("merge"), "node").dropDuplicates(["node"]).withColumnRenamed("root", "family")
    members = stored(texts, "members")
    hub_texts = stored(members.join(hubs, F.col("node") == F.col("hub")).select("family", "hub", F.col("text").alias("hub_text")), "hubs")
    compared = stored(_linked_to_hub(members.join(hub_texts, "family")), "compared")

    sharing = banded.withColumnRenamed("first", "node").join(compared.select("node", "linked"), "node")
    met = _in_blocks(stored(sharing, "sharing")).join(compared.select("node", "text").hint("merge"), "node")
    found = met.groupBy("band", "one", "other").applyInPandas(_compare, "a long, b long")
    classes = connected_components(found.unionAll(compared.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))))

    top = nodes.join(classes, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("root", "first").alias("class"))
    placed = stored(rows.select("id", "node").join(signed.select("node", "digest").distinct(), "node").join(top, "digest").select("id", "node", "class", F.monotonically_increasing_id().alias("row")), "placed")
    classes = stored(placed.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "node", "row")).alias("first"), F.count("*").alias("class_size")), "classes")
    return placed.join(classes, "class").select(
        "id", "node", F.col("first.id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its class of near duplicates and whether it is the one that stays.

    Columns: the id; ``class_id``, the smallest id of the class (null is larger
    than any); ``class_size``; ``kept``. Texts without words are one class; a
    text of fewer than five words equals only texts of the same words.
    Of rows that repeat id and text, one stays at most.
    """
    return _classes(docs, id_col, text_col).select(F.col("id").alias(id_col), "class_id", "class_size", "kept")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns included, with one of each class of near duplicates."""
    fates = stored(_classes(docs, id_col, text_col).groupBy("node").agg(F.count_if("kept").alias("kept"), F.count("*").alias("rows"))
                   .where("kept = 0 or rows > 1"), "fates")
    alone = docs.join(fates, _node(id_col, text_col) == F.col("node"), "left_anti")
    repeated = stored(fates.where("kept = 1").select("node"), "repeated")
    if repeated.isEmpty():
        return alone
    # rows that repeat id and text: any one of them
    rows = docs.select(_node(id_col, text_col).alias("node"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return alone.unionByName(rows.join(repeated, "node").groupBy("node").agg(F.first("doc").alias("doc")).select("doc.*"))


def near_copies_of_documents(spark, tables_dir: str) -> DataFrame:
    """Classes of documents that nearly repeat each other, and the oldest of each that stays."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
