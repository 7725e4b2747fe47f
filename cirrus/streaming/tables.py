"""A result table kept current by a streaming query.

Each micro-batch adds only the rows that it changed, so its cost does not grow with the table. A reader puts them
over the last full version. At the end of a run they are merged into a new full version.

Layout:

- ``<table>/v=<n>``: the full table after a run
- ``<table>/changes/<stream>/<batch>``: rows changed since; Spark's ``_SUCCESS`` file marks a complete batch
- ``<table>/_current``: the version in force, and which stream and which of its batches are merged in it

A batch that is replayed after a failure writes the same folder again, so no input is lost or counted
twice. A run removes the change folders it wrote itself once they are merged; a reader that was using them must
read the table again. Earlier full versions, one for each run, stay until the table's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.sources import storage

BATCH = "_batch"


def _state(spark: SparkSession, root: str) -> dict | None:
    marker = f"{root}/_current"
    return json.loads(storage.read_marker(spark, marker)) if storage.exists(spark, marker) else None


def _pending(spark: SparkSession, root: str, state: dict) -> dict[int, str]:
    """Complete batches that are not merged yet, with their folders."""
    folder = f"{root}/changes/{state['stream']}"
    batches = {int(name): f"{folder}/{name}" for name in storage.list_names(spark, folder)}
    return {b: path for b, path in batches.items() if b > state["batch"] and storage.exists(spark, f"{path}/_SUCCESS")}


def _with_changes(spark: SparkSession, root: str, state: dict, pending: dict[int, str]) -> DataFrame | None:
    table = spark.read.parquet(f"{root}/v={state['version']}") if state["version"] else None
    if not pending:
        return table
    changes, keys = spark.read.parquet(*pending.values()), state["keys"]
    columns = [c for c in changes.columns if c != BATCH]
    last = F.max(F.struct(BATCH, *[c for c in columns if c not in keys])).alias("last")
    changed = changes.groupBy(*keys).agg(last).select(*keys, "last.*").select(*columns)
    return table.join(changed, keys, "left_anti").unionByName(changed) if table is not None else changed


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table after the last complete batch, or None before the first."""
    root = table_path.rstrip("/")
    state = _state(spark, root)
    return state and _with_changes(spark, root, state, _pending(spark, root, state))


def _merge(spark: SparkSession, root: str, state: dict) -> dict:
    """Write the changes into a new full version, and return the state that names it."""
    pending = _pending(spark, root, state)
    if not pending:
        return state
    merged = state | {"version": state["version"] + 1, "batch": max(pending)}
    _with_changes(spark, root, state, pending).write.mode("overwrite").parquet(f"{root}/v={merged['version']}")
    storage.write_marker(spark, f"{root}/_current", json.dumps(merged))
    return merged


def _stream_name(spark: SparkSession, checkpoint_path: str) -> str:
    """A name kept in the checkpoint: batch numbers start again with each new checkpoint."""
    marker = f"{checkpoint_path.rstrip('/')}/stream-name"
    if not storage.exists(spark, marker):
        storage.write_marker(spark, marker, uuid.uuid4().hex)
    return storage.read_marker(spark, marker)


def run_available(
    updates: DataFrame,
    keys: Sequence[str],
    table_path: str,
    checkpoint_path: str,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process every file available now, in micro-batches, then stop.

    `updates` carries the full current value of each changed key, as a streaming aggregation does in update mode.
    Progress lives in `checkpoint_path`; running again later picks up only files that arrived since.
    `state_partitions` (default: the cluster's cores) is the number of state-store partitions of the
    aggregation. Spark fixes it in the checkpoint when the query first starts, so it is applied
    to the session only while the query starts.
    """
    spark, root = updates.sparkSession, table_path.rstrip("/")
    stream, state = _stream_name(spark, checkpoint_path), _state(spark, root)
    if state is None or state["stream"] != stream:
        version = _merge(spark, root, state)["version"] if state else 0
        state = {"version": version, "stream": stream, "batch": -1, "keys": list(keys)}
        storage.write_marker(spark, f"{root}/_current", json.dumps(state))
    written = []

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/changes/{stream}/{batch_id}"
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(path)
        written.append(path)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(add_changes)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    wanted = str(state_partitions or spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    _merge(spark, root, state)
    for path in written:
        storage.delete_own(spark, path)
