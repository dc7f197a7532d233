"""Fill-in-middle: training texts whose middle part moves to the end, between markers.

A text is a row of units: runs of letters, and every other character by
itself. The number of units gives two places to cut at, chosen by a hash of
the row's id. One regular expression per row then captures prefix, middle and
suffix in a single match: its first group takes exactly ``a`` units, its
second ``b - a``. The groups are possessive, so the match never steps back and
takes time in proportion to the text, and the replacement writes the parts in
their new order. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"


def draws(id_col: Column, n: int, salt: str = "1:") -> list[Column]:
    """``n`` (up to 8) numbers below 2^32 for an id, the same on every run; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(salt), F.coalesce(id_col.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(n)]


def units(n: Column) -> Column:
    """The part of a pattern that takes exactly ``n`` units and never gives one back."""
    return F.concat(F.lit(f"((?:{UNIT}){{"), n.cast("string"), F.lit("}+)"))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", plain_percent: int = 10,
                   suffix_first_percent: int = 20, salt: str = "1:") -> DataFrame:
    """Move the middle of most texts to their end.

    The text column becomes the transformed text; ``n_units`` and ``form`` are
    added (columns of these names are replaced), all others stay. Forms:
    ``psm``, prefix, suffix and middle, each after its marker; ``spm``, suffix
    first, for about ``suffix_first_percent`` of the transformed texts; and
    ``plain``, the text as it was, for about ``plain_percent`` of all texts, for
    empty ones and for those that hold a marker. A null text counts as empty.
    Rows with equal ids are cut by equal draws.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_units", "form")]
    text = F.col("text")
    first, second, plain, order = draws(F.col("id"), 4, salt)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{id_col}`").alias("id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = rows.select("row", "id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n_units"))
    form = (F.when((text == "") | text.rlike(MARKER) | (plain % 100 >= 100 - plain_percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    one, other = first % (F.col("n_units") + 1), second % (F.col("n_units") + 1)
    rows = rows.select("row", "text", "n_units", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    pattern = F.concat(F.lit(r"(?s)\A"), units(F.col("a")), units(F.col("b") - F.col("a")), F.lit(r"(.*)\z"))
    parts = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    moved = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, parts))
    return rows.select(*[F.col(f"row.`{c}`") for c in kept], moved.alias(text_col), "n_units", "form")


def parts_of(text: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a transformed text, as a struct; null for a plain one."""
    part = F.split(text, MARKER, 4)
    swapped = form == "spm"
    return F.when(form != "plain", F.struct(
        F.when(swapped, part[2]).otherwise(part[1]).alias("prefix"), part[3].alias("middle"),
        F.when(swapped, part[1]).otherwise(part[2]).alias("suffix")))


def fill_in_middle_of_documents(spark, tables_dir: str) -> DataFrame:
    """Transforms every document and puts it together again; digests of both show whether anything was lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = fill_in_middle(docs)
    rows = rows.select("*", parts_of(F.col("text"), F.col("form")).alias("parts"))
    restored = F.coalesce(F.concat("parts.prefix", "parts.middle", "parts.suffix"), F.col("text"))
    return rows.select(
        "doc_id", F.col("n_units").alias("n"), "form",
        F.char_length("parts.prefix").cast("long").alias("prefix_chars"),
        F.char_length("parts.middle").cast("long").alias("middle_chars"),
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
