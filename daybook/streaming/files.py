"""From delivered CSV files to bronze and the change log, in one batch or as a stream.

Every batch stores the files it finds (see :mod:`daybook.sources.deliveries`)
and then loads the extract days they belong to again, each from all of its
files so far: quarantine, bronze snapshot, and the change log from the earliest
of these days on. All writes replace whole folders, so a batch may be repeated,
and it doesn't matter in which order or in how many batches files arrive.

If the senders' control records are given, a day is held back until all files
they announce have arrived whole; a half-delivered day then never looks as if
people had left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.quality import day_completeness
from daybook.plans.ingest import lines_to_bronze, restate_from_bronze
from daybook.sources.deliveries import read_files, store_files, stored_drops
from daybook.sources.extracts import accepted_drops
from daybook.sources.lake import Lake
from daybook.spec import EntitySpec


def load_days(lake: Lake, spec: EntitySpec, days: list[dt.date], controls: DataFrame | None = None) -> list[dt.date]:
    """Write quarantine and bronze of the given days from the stored files; returns the days that have a snapshot.

    A day without a file under the declared header, or one held back by its
    control records, gets none.
    """
    lines, drops = stored_drops(lake, spec, days)
    ready = accepted_drops(drops, spec).select("ds").distinct()
    if controls is not None:
        ready = ready.join(day_completeness(lines, drops, controls, spec).where("complete"), "ds", "left_semi")
    loaded = sorted(r["ds"] for r in ready.collect())
    lines_to_bronze(lake, lines, drops, spec, days, loaded)
    return loaded


def csv_files_to_bronze(lake: Lake, landing: str, spec: EntitySpec, controls: DataFrame | None = None) -> DataFrame:
    """Load every file of the entity below ``landing`` into bronze, and return all its snapshots."""
    records = read_files(lake.spark.read, landing, [spec])
    store_files(lake, records)
    load_days(lake, spec, sorted(r["ds"] for r in records.select("ds").distinct().collect()), controls)
    return lake.read_bronze_days(spec)


def run_file_stream(spark: SparkSession, lake: Lake, specs: list[EntitySpec], landing: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, controls: Callable[[], DataFrame] | None = None,
                    after_batch: Callable[[Lake], object] | None = None) -> None:
    """Take in all files landed so far that the stream of this ``checkpoint`` hasn't seen.

    ``controls`` reads the control records as they are when a batch is loaded.
    ``after_batch`` runs when a batch has changed a log, to refresh what depends on it.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store_files(lake, batch)
            # one row per entity and extract day in the batch
            touched = batch.select("entity", "ds").distinct().collect()
        finally:
            batch.unpersist()
        changed = False
        for spec in specs:
            days = sorted(r["ds"] for r in touched if r["entity"] == spec.name)
            loaded = load_days(lake, spec, days, controls and controls()) if days else []
            if loaded:
                restate_from_bronze(lake, spec, loaded[0])
                changed = True
        if changed and after_batch is not None:
            after_batch(lake)

    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (read_files(reader, landing, specs).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
