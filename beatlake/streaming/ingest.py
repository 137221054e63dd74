"""Stream exports from the landing zone into the organised monthly partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatlake.operators.cleaning import with_timestamp
from beatlake.operators.frames import create_empty_df
from beatlake.plans.lake import Lake
from beatlake.plans.organize import add_delivery
from beatlake.sources.spec import Source
from beatlake.storage.files import Folder
from beatlake.streaming.running import StreamRun


def start_ingest(
    lake: Lake, source: Source, run: StreamRun, files_per_batch: int | None = None
) -> StreamingQuery:
    """Stream a city's exports into the monthly partitions read by the cleaning stage.

    Each record is written exactly once, with its ``file_path``. Records without a valid date are
    quarantined.
    """
    checkpoint = Folder(lake.spark, run.checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Include the query ID: batch IDs restart with every new checkpoint, even at the same path.
        delivery_id = f"stream-{checkpoint.read_note('metadata')['id']}-{batch_id}"
        batch_df.persist()
        try:
            undated_df = with_timestamp(batch_df, source).filter(
                F.col("timestamp").isNull()
            )
            undated_df.drop("timestamp").write.parquet(
                lake.folder / f"{_undated_folder(source)}/{delivery_id}",
                mode="overwrite",
            )
            add_delivery(lake, source, batch_df, delivery_id)
        finally:
            batch_df.unpersist()

    stream_df = lake.landing.read_stream(source, files_per_batch)
    return run.start(lake.spark, stream_df.writeStream.foreachBatch(write_batch))


def read_undated_records(lake: Lake, source: Source) -> DataFrame:
    """Read a city's streamed records that were quarantined for a null or invalid date."""
    schema = f"file_path string, {source.schema}"
    if not lake.folder.exists(_undated_folder(source)):
        return create_empty_df(lake.spark, schema)
    reader = lake.spark.read.option("recursiveFileLookup", "true")
    return reader.schema(schema).parquet(lake.folder / _undated_folder(source))


def _undated_folder(source: Source) -> str:
    return f"undated/{source.slug}"
