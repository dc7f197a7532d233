"""Labelled rows to learn from: a sample of bounded size, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """The part of the data a row belongs to: crc32 of its id as text, modulo ``folds``; 1 if the id is null."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds, F.lit(1))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts of up to ``per_class`` labelled rows of each class: ``text``, ``y`` (0 or 1) and ``weight``.

    ``labels`` has the columns ``id`` and ``y``; rows with a null are left out,
    and of several labels of one id the largest counts. Rows are drawn in the
    order of a hash of their id. The weights restore the share each class has
    among all labels.
    """
    labels = labels.dropna().groupBy("id").agg(F.max("y").alias("y"))
    sizes = {r["y"]: r["n"] for r in labels.groupBy("y").agg(F.count("*").alias("n")).collect()}
    drawn = None
    for y, n in sizes.items():
        part = labels.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(per_class).withColumn(
            "weight", F.lit(n / min(n, per_class)))
        drawn = part if drawn is None else drawn.unionByName(part)
    if drawn is None:
        drawn = labels.withColumn("weight", F.lit(1.0))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # at most per_class rows of each class: small enough to send to every executor
    return texts.join(F.broadcast(drawn), "id").select("text", F.col("y").cast("int"), "weight")
