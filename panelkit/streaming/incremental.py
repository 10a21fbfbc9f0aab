"""Exactly-once incremental rollups over a file stream.

Each micro-batch is reduced to small partial sums per output key and added to
the running sums of the last committed batch; the new running sums and the
finished table are written to fresh folders and recorded in a commit log, so a
batch reads one earlier table, not every earlier batch. The stream's own
checkpoint makes a restart resume with the next unprocessed files, and a batch
that is replayed after a failure finds its commit and is skipped, so no input
counts twice. Nothing is overwritten or deleted: running sums and versions are
append-only, and readers take the newest committed version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id long, sums_path string, output_path string, held_path string"
# Most files that one micro-batch takes; a longer backlog takes several batches.
FILES_PER_BATCH = 1000


def _commits(spark: SparkSession, state_dir: str) -> DataFrame | None:
    try:
        return (spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .json(f"{state_dir}/commits"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed(spark: SparkSession, state_dir: str) -> list[tuple[int, str, str, str | None]]:
    """(batch_id, sums_path, output_path, held_path) of every committed batch, in order.

    One row per micro-batch: the log grows with the number of batches, not rows.
    """
    log = _commits(spark, state_dir)
    if log is None:
        return []
    return [tuple(r) for r in log.orderBy("batch_id").collect()]


def read_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest committed version of the rolled-up table."""
    done = committed(spark, state_dir)
    if not done:
        raise FileNotFoundError(f"no committed batch under {state_dir}")
    return spark.read.parquet(done[-1][2])


def run_incremental(spark: SparkSession, stream: DataFrame,
                    partials: Callable[[DataFrame], DataFrame],
                    finish: Callable[[DataFrame], DataFrame],
                    keys: list[str], sums: list[str],
                    state_dir: str, output_dir: str,
                    hold: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None) -> None:
    """Run ``stream`` to the end of the available input, keeping the table current.

    ``partials`` turns one batch into additive sums (``sums`` per ``keys``);
    ``finish`` turns the running sums into the current table. ``hold`` splits the rows
    into those to count now and those that the next batch gets again.
    """
    # The log is read once per run; batches of one run commit in order, so the
    # in-memory copy stays current. A restart reads the log afresh.
    done = committed(spark, state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        if any(b == batch_id for b, *_ in done):
            return
        tag = f"b{batch_id:010d}-{uuid.uuid4().hex}"
        held_path = None
        if hold is not None:
            if done and done[-1][3]:
                batch = batch.unionByName(spark.read.schema(batch.schema).parquet(done[-1][3]))
            batch, held = hold(batch)
            held_path = f"{state_dir}/held/{tag}"
            held.write.parquet(held_path)
        part = partials(batch)
        if done:
            part = spark.read.parquet(done[-1][1]).unionByName(part)
        sums_path = f"{state_dir}/sums/{tag}"
        sum_partials(part, keys, sums).write.parquet(sums_path)
        out_path = f"{output_dir}/{tag}"
        finish(spark.read.parquet(sums_path)).write.parquet(out_path)
        (spark.createDataFrame([(batch_id, sums_path, out_path, held_path)], COMMIT_SCHEMA)
         .coalesce(1).write.json(f"{state_dir}/commits/{tag}"))
        done.append((batch_id, sums_path, out_path, held_path))

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def landed_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = FILES_PER_BATCH
                  ) -> DataFrame:
    """Parquet files under ``landing`` as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def sum_partials(parts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Add up additive partial columns per key."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])
