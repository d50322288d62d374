"""Helpers for reading a folder as a stream and processing all available micro-batches."""

import json
from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.files import FORMATS
from smeltery.sources.filesystem import FileSystem

# By default Spark ignores files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    folder: str,
    source_format: str,
    schema: str,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Stream files from a folder recursively, regardless of age. The ``text`` format yields one row per line.

    A record that does not match the schema fails the stream, unless the reader ``options`` override this.
    """
    spark_format, dialect = FORMATS.get(source_format, (source_format, {}))
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": MAX_FILE_AGE,
        "mode": "FAILFAST",
        **dialect,
        **options,
    }
    reader = spark.readStream.options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, spark_format, schema)


def process_available(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Mapping[str, int]], object],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on every available micro-batch, then stop.

    Spark replays the last batch after an interruption, so ``process_batch`` also receives the batch position
    and commits it as ``progress`` to make its writes idempotent. The position is keyed by the stream ID in
    the checkpoint, so batches from a new checkpoint are never mistaken for old ones. Exceptions raised by
    ``process_batch`` propagate to the caller unwrapped.
    """
    storage = FileSystem(stream.sparkSession, checkpoint)
    errors = []

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]
        try:
            process_batch(batch_df, {f"stream {stream_id}": batch_id})
        except Exception as exc:
            errors.append(exc)
            raise

    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    try:
        writer.start(checkpointLocation=checkpoint).awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
