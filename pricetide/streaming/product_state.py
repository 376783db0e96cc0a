"""Maintain a short history per product in Spark's state store.

Spark builds several pandas DataFrames for every grouping key of a stateful Python operator, which
costs far more than updating one product, so products are hashed into buckets that share a key. The
bucket count scales with the feed size to keep each bucket small. If the feed size is unknown, no
fixed count can bound the bucket size, so state is keyed by product instead.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from pricetide.session import pickle_module_by_value
from pricetide.sources.versions import Version, VersionedFolder

pickle_module_by_value(__name__)

FEED_BYTES_PER_BUCKET = 16 * 1024
MIN_BUCKETS_PER_PARTITION = 64
# Spark would use radix sort for a numeric key, which reserves more memory per row.
BUCKET_SETTINGS = {"spark.sql.sort.enableRadixSort": "false"}

Rows = list[tuple]


def get_or_init_bucket_count(
    spark: SparkSession, root: str, feed_bytes: int | None
) -> int | None:
    """Return the bucket count for the job under ``root``, or None if it is not bucketed.

    The count is derived from the total feed size, ``feed_bytes``, on the first call. It is then
    persisted and reused, so that a product always maps to the same state key.
    """

    def init_bucket_count(version: Version) -> None:
        min_buckets = MIN_BUCKETS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        count = (
            max(min_buckets, ceil(feed_bytes / FEED_BYTES_PER_BUCKET))
            if feed_bytes
            else None
        )
        version.notes["count"] = count

    return (
        VersionedFolder(spark, f"{root}/buckets")
        .write_once(init_bucket_count)
        .notes["count"]
    )


def track_product_state(
    df: DataFrame,
    combine_fn: Callable[[pd.DataFrame], pd.DataFrame],
    update_fn: Callable[[Rows, Iterable[tuple]], Rows],
    diff_fn: Callable[[Rows, Rows], Rows],
    change_schema: str,
    buckets: int | None = None,
) -> DataFrame:
    """Update product histories from ``df`` and return a stream of changes by ``product_id``.

    ``combine_fn`` pre-aggregates rows by product and day before the shuffle, so a high-volume
    product does not become a hot key. ``update_fn`` takes a history and a batch of the product's
    new rows, without the leading ``product_id``, and returns the updated history, with at most one
    row per day. ``diff_fn`` derives change rows from the history before and after a micro-batch.

    Every row must have a non-null ``product_id``. Histories are stored as JSON, so those of other
    products in the same bucket do not need to be deserialized.
    """
    product_field = df.schema["product_id"]
    num_columns = len(df.columns)
    state_schema = f"histories map<{product_field.dataType.simpleString()}, string>"
    output_schema = StructType([product_field, *StructType.fromDDL(change_schema)])
    output_columns = pd.Index(output_schema.names)

    def group_by_product(batch: pd.DataFrame) -> dict[object, Rows]:
        rows_by_product = defaultdict(list)
        for row in batch.to_numpy(object).tolist():
            rows_by_product[row[0]].append(tuple(row[1:num_columns]))
        return rows_by_product

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored = state.get[0] if state.exists else {}
        previous, current = {}, {}
        for batch in batches:
            for product_id, rows in group_by_product(batch).items():
                if product_id not in previous:
                    previous[product_id] = list(
                        map(tuple, json.loads(stored.get(product_id, "[]")))
                    )
                current[product_id] = update_fn(
                    current.get(product_id, previous[product_id]), rows
                )
        state_updates, changes = {}, []
        for product_id, history in current.items():
            if history != previous[product_id]:
                state_updates[product_id] = json.dumps(history)
                changes += [
                    (product_id, *change)
                    for change in diff_fn(previous[product_id], history)
                ]
        if state_updates:
            state.update((stored | state_updates,))
        if changes:
            yield pd.DataFrame(changes, columns=output_columns, dtype=object)

    combined_df = df.mapInPandas(lambda batches: map(combine_fn, batches), df.schema)
    if buckets:
        combined_df = combined_df.withColumn(
            "bucket", F.pmod(F.xxhash64("product_id"), buckets)
        )
    return combined_df.groupBy(
        "bucket" if buckets else "product_id"
    ).applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
