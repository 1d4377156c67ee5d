"""The weekly claims load driven as a stream of arriving claim files.

Each micro-batch is merged into the claim store by `ClaimStore.load_claims`:
the key map grows append-only, and a row replaces the stored row for its
person and week unless the stored batch is newer.  There is no watermark: a
correction of any age replaces the older row.  Progress is kept in the
stream checkpoint, so a restart resumes where it stopped; a micro-batch
replayed after a failure merges the same rows again and changes nothing.
A batch may arrive split over several files; the ledger records every
batch merged, for later batch loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators.store import ClaimStore
from caseload.sources.files import RAW_CLAIM_SCHEMA


def claims_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 10) -> DataFrame:
    """Raw claim files under `source_dir` as a stream with the declared all-text schema."""
    return (spark.readStream.schema(RAW_CLAIM_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def run_claims_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint_location: str,
                      occupations: DataFrame, as_of: str | None = None,
                      max_files_per_trigger: int = 10, available_now: bool = True):
    """Merge every arriving micro-batch into the store; returns the streaming query.

    With `available_now` the query processes what has landed and stops;
    otherwise it keeps running and merges files as they arrive.
    """
    store = ClaimStore(spark, store_root)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            store.load_claims(batch, occupations, as_of, skip_loaded=False)

    writer = (claims_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(merge)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_until_caught_up(spark: SparkSession, source_dir: str, store_root: str, checkpoint_location: str,
                           occupations: DataFrame, as_of: str | None = None,
                           max_files_per_trigger: int = 10) -> DataFrame:
    """Process everything that has landed, then return the current panel."""
    query = run_claims_stream(spark, source_dir, store_root, checkpoint_location, occupations, as_of,
                              max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ClaimStore(spark, store_root).panel()
