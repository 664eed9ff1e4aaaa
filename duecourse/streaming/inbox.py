"""Streaming file sources that read from an inbox, a landing folder for Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duecourse.session import run_concurrently
from duecourse.storage.paths import SharedPath
from duecourse.storage.scratch import temporary_folder

MAX_BYTES_PER_BATCH = 64 << 30
REPLAY_DELIVERIES = 3


def read_inbox(inbox: SharedPath, schema: StructType) -> DataFrame:
    """Read ``inbox`` as a stream with an explicit schema and a bounded micro-batch size."""
    inbox.create_folder()
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
    }
    return inbox.spark.readStream.schema(schema).options(**options).parquet(inbox.uri)


def replay(
    start: Callable[..., StreamingQuery],
    *tables: DataFrame,
    deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Replay static tables through a streaming job, calling ``start`` with one stream per table.

    Rows are randomly split into deliveries, so they arrive out of order. The job processes one delivery, stops, and
    resumes from its checkpoint for the next, like a scheduled run. A large delivery spans multiple micro-batches.
    """
    spark = tables[0].sparkSession
    with temporary_folder(spark, "replay") as replay_dir:
        sources = {f"table-{index}": df for index, df in enumerate(tables)}

        def prepare_stream(name: str) -> DataFrame:
            bucketed_df = sources[name].withColumn(
                "delivery", floor(rand(0) * deliveries)
            )
            bucketed_df.write.partitionBy("delivery").parquet(
                (replay_dir / "waiting" / name).uri
            )
            if not (replay_dir / "waiting" / name).names():
                # Write an empty file; otherwise no micro-batch runs and the output table is never created.
                sources[name].write.parquet((replay_dir / name).uri)
            return read_inbox(replay_dir / name, sources[name].schema)

        streams = run_concurrently(spark, prepare_stream, sources)
        for delivery_id in range(deliveries):
            for name in sources:
                if (
                    delivery_dir := replay_dir
                    / "waiting"
                    / name
                    / f"delivery={delivery_id}"
                ).exists():
                    delivery_dir.move_to(replay_dir / name / f"delivery-{delivery_id}")
            start(*streams).awaitTermination()
