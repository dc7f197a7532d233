"""Delivered CSV files: tolerant reading, and a store of what they hold.

Files land below ``<landing>/entity=<entity>/ds=YYYY-MM-DD/drop_id=<id>/``. Nothing
in a file can stop a load. Every record is read as text, the header like any
other, so that each file's own header can be compared with the declared
columns; a record with too few or too many fields is marked ``malformed``.

The store keeps the records as Parquet, one folder per file, below
``<lake>/landing_store``. Storing a file again replaces its folder, so a
replayed batch or a second stream over the same files doubles nothing. From
the store come the two tables that all further steps work on: lines, and drops
with their headers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.csvfiles import DIALECT, RECORDS
from daybook.sources.lake import STORED_CODEC, Lake
from daybook.spec import EntitySpec

STORE_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("place", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())), T.StructField("whole", T.StringType()),
    T.StructField("entity", T.StringType()), T.StructField("ds", T.DateType()), T.StructField("file", T.StringType())])


def read_files(reader, landing: str, specs: list[EntitySpec]) -> DataFrame:
    """All records of the entities' files, by a batch or a stream reader (``spark.read`` or ``spark.readStream``).

    ``whole`` is the text of a record whose number of fields differs from the
    declared columns, else null.
    """
    tables = []
    for spec in specs:
        names = [f"f{k}" for k in range(len(spec.columns))]
        schema = T.StructType([*[T.StructField(n, T.StringType()) for n in names], T.StructField("whole", T.StringType()),
                               T.StructField("ds", T.DateType()), T.StructField("drop_id", T.LongType())])
        records = (reader.schema(schema).options(**DIALECT).options(**RECORDS)
                   .option("columnNameOfCorruptRecord", "whole").csv(f"{landing.rstrip('/')}/entity={spec.name}"))
        tables.append(records.select(
            F.lit(spec.name).alias("entity"), "ds", "drop_id", F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.hex(F.xxhash64("_metadata.file_path")).alias("file"), F.array(*names).alias("fields"), "whole"))
    return reduce(DataFrame.unionByName, tables)


def _store(lake: Lake) -> str:
    return f"{lake.root}/landing_store"


def store_files(lake: Lake, records: DataFrame) -> None:
    """Store the records of whole files, replacing what was stored of the same files.

    A file is read in one piece and in order, so the numbers given to its
    records (``place``) are consecutive.
    """
    numbered = records.withColumn("place", F.monotonically_increasing_id())
    (numbered.select(*STORE_SCHEMA.fieldNames()).write.partitionBy("entity", "ds", "file").mode("overwrite")
     .option("compression", STORED_CODEC).option("partitionOverwriteMode", "dynamic").parquet(_store(lake)))


def stored_drops(lake: Lake, spec: EntitySpec, days: list) -> tuple[DataFrame, DataFrame]:
    """Lines and drops of the given days, as far as their files are stored.

    Lines have the columns of delivered lines and ``malformed``. The fields of
    a file with another header are null, as nothing says what they are.
    """
    rows = (lake.spark.read.schema(STORE_SCHEMA).parquet(_store(lake))
            .where((F.col("entity") == spec.name) & F.col("ds").isin(days)))
    text = F.coalesce("whole", F.array_join("fields", ",", ""))
    files = rows.groupBy("entity", "ds", "drop_id", "file", "file_name", "landed_at").agg(
        F.min("place").alias("first"), F.min_by(text, "place").alias("header"))
    # one row per delivered file, found once and sent to every executor, so that no line is moved to join them
    files = lake.spark.createDataFrame(files.collect(), files.schema)
    drops = files.select("drop_id", "entity", "ds", "file_name", "header", "landed_at")
    known = files.select("ds", "file", "first", (F.col("header") == spec.header).alias("declared"))
    lines = rows.join(F.broadcast(known), ["ds", "file"])
    lines = lines.where(F.col("place") > F.col("first")).select(
        "drop_id", (F.col("place") - F.col("first") + 1).cast("int").alias("line_no"), "ds",
        *[F.when(F.col("declared"), F.col("fields")[k]).alias(name) for k, name in enumerate(spec.source_names)],
        "landed_at", F.col("whole").isNotNull().alias("malformed"))
    return lines, drops
