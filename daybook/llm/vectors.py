"""Near duplicates among embeddings, by an exact join on parts of the vectors.

For unit vectors, a cosine of c or more means a squared distance of 2 - 2c or
less. The vectors are rotated at random and cut into blocks, and each block is
allowed its share of that distance, in proportion to its dimensions: a pair
that exceeds every share exceeds the whole. So each linked pair is close in at
least one block. There, each vector is at home with the nearest of a few pivots,
and visits every other pivot whose vectors may lie within its range.

Only the coordinates of the block are sent to its pivots. They tell which
vectors may be linked, and connect these in groups. Then each vector of a group
is sent once, in full, and all pairs of a group are checked by their cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import connected_components
from daybook.llm.stored import stored

LEAST_COSINE = 0.98
#: Dimensions of a block.
BLOCK = 16
#: Vectors of a cell or group compared at once; a larger one is dealt out in parts.
PART = 3000
#: So many visitors of a cell are compared with them.
VISITORS = 12_000
#: Pivots of a block, at most. More would compare fewer pairs, but send each vector to more of them.
PIVOTS = 64
#: Groups of so many vectors, or fewer, are compared several at a time.
SMALL = 250


@lru_cache(maxsize=4)
def rotation(n: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(n, n)))
    return q * np.sign(np.diag(r))


def block_starts(n: int) -> list[int]:
    return list(range(0, n, BLOCK))


def ranges(n: int, least: float) -> np.ndarray:
    """The squared distance each block is allowed, with room for rounding."""
    size = np.diff([*block_starts(n), n])
    return (2 - 2 * least) * size / n + 1e-9


def _number_type(vectors: DataFrame) -> str:
    """How the components are kept: as given if they are floats, else as doubles."""
    return "<f4" if vectors.schema["vector"].dataType.simpleString() == "array<float>" else "<f8"


def _unit(column: pd.Series, kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(column), kind).reshape(len(column), -1).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _prepared(vectors: DataFrame, kind: str) -> DataFrame:
    """Vectors as bytes, and ``node``, which equal directions of one label share; null where a vector links with nothing."""
    def run(frames):
        for frame in frames:
            units, values = [], []
            for v in frame["vector"]:
                x = None if v is None else np.asarray(v, float)
                length = 0.0 if x is None or not len(x) or not np.isfinite(x).all() else float(np.linalg.norm(x / (np.abs(x).max() or 1.0)))
                units.append(None if not length else (x / np.abs(x).max() / length).tobytes())
                values.append(None if not length else x.astype(kind).tobytes())
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "unit": units, "vector": values})

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInPandas(run, f"id long, label {label}, unit binary, vector binary").select(
        "id", "label", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull(), F.xxhash64("label", "unit")).alias("node"), "vector")


def _visits(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and for each pivot whether one of its vectors may lie within a distance of 1.

    All vectors at home with a pivot lie on its side of the plane halfway to
    any other pivot, so that a row which is farther than 1 from that side has
    none of them in range.
    """
    far = (x * x).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(axis=1)
    between = np.linalg.norm(pivots[:, None] - pivots[None, :], axis=2)
    rounding = 1e-6 + 1e-12 * np.abs(far).max(initial=0)
    visits = np.ones(far.shape, bool)
    for other in range(len(pivots)):
        visits &= far - far[:, [other]] <= 2 * between[other] + rounding
    return far.argmin(axis=1), visits


def _cells(nodes: DataFrame, least: float, pivots: dict[int, np.ndarray], kind: str) -> DataFrame:
    """One row for each block and each of its pivots that a vector visits: ``home`` where it is nearest.

    ``place`` holds the block's coordinates, in ranges of the block.
    """
    def run(frames):
        for frame in frames:
            for size, some in frame.groupby(frame["vector"].str.len(), sort=False):
                unit = _unit(some["vector"], kind)
                n = unit.shape[1]
                turned, centres = unit @ rotation(n), pivots.get(n, np.zeros((1, n))) @ rotation(n)
                for b, (start, allowed) in enumerate(zip(block_starts(n), ranges(n, least))):
                    x, c = (m[:, start:start + BLOCK] / allowed**0.5 for m in (turned, centres))
                    home, visits = _visits(x, c)
                    rows, cells = visits.nonzero()
                    places = np.array([row.tobytes() for row in x.astype("<f2")], object)
                    yield pd.DataFrame({"label": some["label"].to_numpy()[rows], "cell": (n * 100_000 + b) * PIVOTS + cells, "home": cells == home[rows],
                                        "node": some["node"].to_numpy()[rows], "place": places[rows]})

    label = nodes.schema["label"].dataType.simpleString()
    return nodes.mapInPandas(run, f"label {label}, cell long, home boolean, node long, place binary")


def _connected(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each row's and each column's node is connected with."""
    root_a, root_b = a.copy(), b.copy()
    far = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(root_a, np.array([root_b[row].min(initial=far) for row in near]))
        new_b = np.minimum(root_b, np.array([new_a[row].min(initial=far) for row in near.T]))
        if (new_a == root_a).all() and (new_b == root_b).all():
            return root_a, root_b
        root_a, root_b = new_a, new_b


def _meet(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """What connects the vectors at home in one part of a cell with those of another part that are close to them in the block."""
    left, right = frame[frame["first"]], frame[frame["second"]]
    if left.empty or right.empty:
        return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
    x, y = (np.frombuffer(b"".join(side["place"]), "<f2").reshape(len(side), -1).astype(float) for side in (left, right))
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    xx, yy = (x * x).sum(axis=1), (y * y).sum(axis=1)
    largest = max(xx.max(), yy.max())
    rounding = 2.0**-9 * largest**0.5 + 1e-3 + 1e-6 * largest
    if largest < 10_000:  # else single precision is too coarse
        x, y, xx, yy = (m.astype(np.float32) for m in (x, y, xx, yy))
    near = np.empty((len(a), len(b)), bool)
    for at in range(0, len(a), 1000):
        some = slice(at, at + 1000)
        near[some] = x[some] @ (2 * y.T) - yy >= xx[some, None] - (1 + rounding)**2
        near[some] &= a[some, None] < b
    rows, columns = near.any(axis=1), near.any(axis=0)
    a, b = a[rows], b[columns]
    root_a, root_b = _connected(near[np.ix_(rows, columns)], a, b)
    return pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([root_a, root_b])})


def _links(least: float, kind: str):
    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """Links between two parts of a group, or within one: how many each vector has, and what connects them."""
        _, _, p, q = key
        left, right = frame[frame["own"] == p], frame[frame["own"] == q]
        if left.empty or right.empty:
            return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64")})
        a, b = left["node"].to_numpy(), right["node"].to_numpy()
        near = _unit(left["vector"], kind) @ _unit(right["vector"], kind).T >= least
        near &= left["root"].to_numpy()[:, None] == right["root"].to_numpy()
        if p == q:
            near &= a[:, None] < b
        counts_a, counts_b = near @ right["n"].to_numpy(), left["n"].to_numpy() @ near
        rows, columns = near.any(axis=1), near.any(axis=0)
        a, b = a[rows], b[columns]
        root_a, root_b = _connected(near[np.ix_(rows, columns)], a, b)
        return pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([root_a, root_b]),
                             "links": np.concatenate([counts_a[rows], counts_b[columns]])})
    return compare


def _may_link(nodes: DataFrame, least: float, kind: str) -> DataFrame:
    """``node`` and ``root`` of vectors that are close to another in a block: linked ones have equal roots."""
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    few = nodes.orderBy("node").limit(int(min(PIVOTS, largest // PART + 1))).select("vector").toPandas()["vector"]  # a random choice, as nodes are hashes
    units = [_unit(pd.Series([v]), kind)[0] for v in few]
    pivots = {n: np.array([u for u in units if len(u) == n]) for n in {len(u) for u in units}}
    cells = _cells(nodes.select("label", "node", "vector"), least, pivots, kind)
    large = stored(cells.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / PART).cast("int").alias("rows"), F.ceil(F.count("*") / VISITORS).cast("int").alias("columns"))
        .where("rows > 1 or columns > 1"), "parts")
    placed = cells.join(F.broadcast(large), ["label", "cell"], "left")
    for own, parts in (("row", "rows"), ("column", "columns")):
        placed = placed.withColumn(parts, F.greatest(F.coalesce(parts, F.lit(1)), F.lit(1)))
        placed = placed.withColumn(own, F.pmod(F.xxhash64("node"), F.col(parts)).cast("int"))
    # a pair meets where the smaller node is at home: in the row of its part, and the column of the other's
    met = placed.select("label", "cell", "node", "place", F.expr("""inline(concat(
        transform(sequence(0, rows - 1), p -> struct(p AS p, `column` AS q, home AND p = `row` AS first, true AS second)),
        transform(filter(sequence(0, columns - 1), q -> home AND q != `column`), q -> struct(`row` AS p, q AS q, true AS first, false AS second))))"""))
    return connected_components(stored(met.groupBy("label", "cell", "p", "q").applyInPandas(_meet, "a long, b long"), "close"))


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: how many others of its label have a cosine of ``least`` or more, and its component.

    Columns: the id; ``n_links``; ``component_id``, the smallest id that links
    lead to; ``kept``, whether that is its own. Vectors that are null, zero or
    not finite, or without label, link with nothing. Equal vectors count as
    links of each other but are compared with others once.
    """
    given = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").alias("label"),
        F.when(~F.exists(F.col(f"`{vector_col}`"), lambda x: x.isNull()), F.col(f"`{vector_col}`")).alias("vector"))
    kind = _number_type(given)
    prepared = _prepared(given, kind)
    rows = stored(prepared.select("id", "node"), "vectors")
    nodes = stored(prepared.where("node is not null").groupBy("node", "label").agg(
        F.count("*").alias("n"), F.min("id").alias("first"), F.min("vector").alias("vector")), "nodes")

    groups = _may_link(nodes, least, kind)
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    together = int(np.ceil(groups.count() / (4 * SMALL))) or 1
    groups = groups.join(sizes, "root").select(
        "node", "root", F.when(F.col("size") <= SMALL, F.pmod(F.xxhash64("root"), F.lit(together))).otherwise(F.col("root")).alias("at"),
        F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    sent = nodes.join(groups, "node").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).select(
        F.length("vector").alias("width"), "at", "own", "node", "root", "n", "vector",
        F.expr("inline(transform(sequence(0, parts - 1), k -> struct(least(k, own) AS p, greatest(k, own) AS q)))"))
    found = stored(sent.groupBy("width", "at", "p", "q").applyInPandas(_links(least, kind), "a long, b long, links long"), "links")

    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    roots = connected_components(found.select("a", "b"))
    joined = stored(nodes.select("node", "n", "first").join(links, "node", "left").join(roots, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "first", F.coalesce("root", "node").alias("root")), "joined")
    smallest = stored(joined.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    known = stored(joined.join(smallest, "root").select("node", "n_links", "component_id"), "known")
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_vectors_of_embeddings(spark, tables_dir: str) -> DataFrame:
    """Embeddings that nearly repeat others of their label, and the first of each component, which stays."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
