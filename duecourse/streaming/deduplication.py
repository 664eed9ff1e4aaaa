"""Streaming deduplication with no limit on the delay between duplicates.

``dropDuplicates`` on a stream shuffles all duplicates of a row to the same task. Both operators here deduplicate
map-side before the shuffle, so a heavily duplicated row does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr


def deduplicate_in_update_mode(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    An aggregation in update mode emits the groups updated by a batch. The current timestamp is fixed per batch and
    checkpointed, so a group whose minimum and maximum batch times are equal has not appeared in an earlier batch.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_in_append_mode(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once in append output mode, e.g. before a join, where Spark disallows aggregation."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
