"""Restartable Structured Streaming jobs over arriving files.

Every job reads files with a declared schema, keeps its progress in a
caller-given checkpoint folder and writes through a sink that is safe to
replay:

* ``append_files`` -- Spark's Parquet file sink, exactly-once through its
  own commit log (``_spark_metadata``): a restart takes in only files not
  yet processed and never writes a row twice.
* ``epoch_folders`` -- ``foreachBatch`` writing each micro-batch to a folder
  named by its batch id with overwrite, so replaying a batch after a crash
  replaces its earlier, partial output instead of adding to it.

``run_available`` processes everything that has arrived and stops (the
``availableNow`` trigger), which is how a scheduled job or a restart after a
stop consumes a backlog; ``trigger_seconds`` runs continuously instead.
"""

from featurepanel.streaming.files import (
    append_files,
    epoch_folders,
    file_stream,
    latest_per_key,
    read_epochs,
    run_available,
    run_microbatch,
    write_epoch,
)

__all__ = [
    "append_files",
    "epoch_folders",
    "file_stream",
    "latest_per_key",
    "read_epochs",
    "run_available",
    "run_microbatch",
    "write_epoch",
]
