"""Incremental aggregates maintained from a table read as a stream.

Every job here follows one pattern:

* the source is the table's Parquet folder read with ``readStream`` and its
  declared schema; a micro-batch takes all new files unless a limit is given;
* a streaming aggregation in ``update`` mode emits, per micro-batch, the full
  current value of every key the batch touched;
* ``foreachBatch`` writes those rows to a new folder
  ``updates/_batch=<id>/attempt=<uuid>``; a batch replayed after a failure adds an
  identical copy, which the per-key reduction below absorbs, so nothing is ever
  deleted or overwritten;
* the current result is, per key, the row of the highest batch id;
* every ``compact_every`` batches the current result is written as a snapshot
  (``snapshot/_batch=<id>``), so reading it touches one snapshot and the
  updates after it, not every batch since the stream began.

The checkpoint makes the source offsets exactly-once and the batch-keyed
overwrite makes the sink idempotent, so a stopped job resumes without
counting a row twice.  By default its folder depends on the job and the input
folder alone, so calling the job again processes only the files added since.
A stream never rereads a path, so if a file that was read has changed since, the
job starts afresh in a new folder beside the old state.
There is no watermark: late rows always count, however old they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.session import lasting_dir
from terratitle.sources.catalog import table_path
from terratitle.sources.schemas import SCHEMAS

BATCH_COL = "_batch"


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path as a glob, which a file stream accepts for a single file or a folder."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table as a stream; without ``files_per_batch`` a micro-batch takes every new file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(tables_dir, name))


def state_dir(spark: SparkSession, out_dir: str, tables_dir: str, name: str) -> str:
    """The folder in ``out_dir`` for the state of the table's files as they are now.

    Length and modification time of every file are kept in ``out_dir``; when a
    known file differs from them, a new, empty state begins.
    """
    files = spark.read.format("binaryFile").load(stream_path(tables_dir, name))
    now = files.select("path", "length", "modificationTime")
    known, turn = read_if_there(spark, f"{out_dir}/_files/read"), 0
    if known is not None:
        turn = known.agg(F.max("turn")).first()[0] or 0
        known = known.where(F.col("turn") == turn).drop("turn")
        if now.join(known.select("path"), "path", "left_semi").join(known, now.columns, "left_anti").isEmpty():
            now = now.join(known, now.columns, "left_anti")
        else:
            turn += 1
    if not now.isEmpty():
        now.withColumn("turn", F.lit(turn)).write.mode("append").parquet(f"{out_dir}/_files/read")
    return f"{out_dir}/_again/{turn}" if turn else out_dir


COMPACT_EVERY = 50


def run_updates(aggregated: DataFrame, out_dir: str, keys: Sequence[str], schema: str,
                compact_every: int = COMPACT_EVERY) -> None:
    """Run ``aggregated`` (an update-mode streaming aggregate) over all available input."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id)).write.parquet(
            f"{out_dir}/updates/{BATCH_COL}={batch_id}/attempt={uuid.uuid4().hex}"
        )
        if compact_every and batch_id % compact_every == compact_every - 1:
            snapshot = current_state(batch.sparkSession, out_dir, keys, schema, upto=batch_id)
            snapshot.write.parquet(f"{out_dir}/snapshot/{BATCH_COL}={batch_id}/attempt={uuid.uuid4().hex}")

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows under ``path``; None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def current_state(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str,
                  upto: int | None = None) -> DataFrame:
    """Per key, the row emitted by the latest micro-batch (up to batch ``upto``)."""
    updates = read_if_there(spark, f"{out_dir}/updates")
    if updates is None:
        return spark.createDataFrame([], schema)
    updates = updates.drop("attempt")
    snapshots = read_if_there(spark, f"{out_dir}/snapshot")
    if upto is not None:
        updates = updates.where(F.col(BATCH_COL) <= upto)
        if snapshots is not None:
            snapshots = snapshots.where(F.col(BATCH_COL) < upto)
    rows = updates
    if snapshots is not None:
        newest = snapshots.agg(F.max(BATCH_COL)).first()[0]
        if newest is not None:
            base = (
                spark.read.parquet(f"{out_dir}/snapshot/{BATCH_COL}={newest}")
                .drop("attempt")
                .withColumn(BATCH_COL, F.lit(newest))
            )
            rows = base.unionByName(updates.where(F.col(BATCH_COL) > newest))
    values = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def incremental(spark: SparkSession, tables_dir: str, name: str, job: str,
                build: Callable[[DataFrame], DataFrame], keys: Sequence[str], schema: str,
                out_dir: str | None = None, files_per_batch: int | None = None,
                compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Stream table ``name`` through ``build`` into ``out_dir`` and return the current result."""
    out = state_dir(spark, out_dir or lasting_dir(spark, job, tables_dir), tables_dir, name)
    run_updates(build(read_stream(spark, tables_dir, name, files_per_batch)), out, keys, schema, compact_every)
    return current_state(spark, out, keys, schema)
