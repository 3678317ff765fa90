"""File-stream sources and replay-safe sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

EPOCH = "epoch"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, read with ``schema``.

    ``glob`` narrows the files taken (e.g. one table's files in a shared
    landing folder); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer: DataStreamWriter, trigger_seconds: int | None) -> DataStreamWriter:
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.trigger(availableNow=True)


def append_files(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger_seconds: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to a Parquet folder (exactly-once file sink)."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger_seconds).start()


def epoch_folders(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Run ``write_batch(batch_df, batch_id)`` for every micro-batch.

    ``write_batch`` must be idempotent per ``batch_id`` (e.g. overwrite a
    folder named by it): after a crash Spark replays the last batch with
    the same id.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, trigger_seconds).start()


def write_epoch(df: DataFrame, output: str, batch_id: int) -> None:
    """Overwrite ``<output>/epoch=<batch_id>`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{EPOCH}={batch_id}")


def read_epochs(spark: SparkSession, output: str, schema: str | None = None) -> DataFrame:
    """All epoch folders of an output, with the ``epoch`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {EPOCH} bigint")
    return reader.parquet(output)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = EPOCH) -> DataFrame:
    """For update-mode outputs: the row of the greatest ``order`` per key."""
    rest = [c for c in df.columns if c not in keys and c != order]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_r")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to consume its backlog and stop;
    re-raise its failure if it had one."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def run_microbatch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    interval: int | None = None,
) -> StreamingQuery:
    """Apply a stateless ``transform`` to an arriving stream and append the
    result to a Parquet folder, with progress in ``checkpoint``.

    Without ``interval`` the backlog is consumed and the query stops (and
    this call waits for it); with ``interval`` seconds it keeps running and
    the running query is returned.
    """
    query = append_files(stream.transform(transform), output, checkpoint, trigger_seconds=interval)
    return query if interval else run_available(query)
