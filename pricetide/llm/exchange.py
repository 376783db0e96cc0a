"""Batched request/response lookups against tasks that each own a hash range.

Shuffling one row per hash would cost several times the size of the hash itself. Instead, each
chunk of documents sends one packed request to each range owner and receives one response from
each. This takes two ordinary shuffles, which Spark recomputes if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import chunks, pack_records, release_memory, find_run_offsets
from pricetide.llm.frames import KEY

# Bytes of text whose hashes a task holds at once. A task needs about 20 times this in memory.
# Message size is quadratic in this value, so for large corpora set it as high as executors allow.
TASK_BYTES = 8 << 20
MAX_OWNER_TASKS = 1 << 16
MESSAGE_SCHEMA = "sender long, owner int, is_note boolean, body binary"

ChunkState = Mapping[str, np.ndarray]
Messages = tuple[np.ndarray, pa.Array]


def pack_messages(records: np.ndarray, owner: np.ndarray) -> Messages:
    """Pack records into one message per owner. The records must be sorted by ``owner``."""
    bounds = find_run_offsets(owner)
    return owner[bounds[:-1]], pack_records(records, bounds)


def build_key_state(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: chunk[name].to_numpy() for name in KEY}


def run_exchange(
    rows: DataFrame,
    num_owners: int,
    build_requests: Callable[[pa.RecordBatch, int], tuple[ChunkState, Messages]],
    build_responses: Callable[[pa.Array], pa.Array],
    build_results: Callable[[ChunkState, pa.Array], pa.Table],
    schema: str,
    chunk_bytes: int,
    size_col: str = "text",
) -> DataFrame:
    """Run one request/response round over keyed rows.

    ``build_requests`` maps a size-bounded chunk of rows to its state and its requests to the
    owners, which are distributed evenly across tasks. ``build_responses`` returns one response
    for each request an owner receives. ``build_results`` combines a chunk's state and its
    responses, ordered by owner, into output rows. A chunk should request each hash only once, so
    that a frequent hash does not overload its owner.
    """

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        first_sender_id = TaskContext.get().partitionId() << 32
        for sender_id, chunk in enumerate(
            chunks(batches, chunk_bytes, size_col), first_sender_id
        ):
            state, (owner_ids, bodies) = build_requests(chunk, num_owners)
            np.savez(state_buffer := BytesIO(), **state)
            yield pa.record_batch(
                {
                    "sender": np.full(len(owner_ids) + 1, sender_id),
                    # The chunk state passes unchanged through an owner chosen by sender id hash.
                    "owner": np.append(
                        hash((sender_id,)) % num_owners, owner_ids
                    ).astype(np.int32),
                    "is_note": np.arange(len(owner_ids) + 1) == 0,
                    "body": pa.concat_arrays(
                        [pa.array([state_buffer.getvalue()]), bodies]
                    ),
                }
            )
        release_memory()

    def handle_requests(messages: pa.Table) -> pa.Table:
        states = messages.filter(pc.field("is_note"))
        requests = messages.filter(~pc.field("is_note"))
        if not len(requests):
            return states
        responses = build_responses(requests["body"].combine_chunks())
        return pa.concat_tables([states, requests.set_column(3, "body", responses)])

    def handle_responses(messages: pa.Table) -> pa.Table:
        sorted_messages = messages.sort_by(
            [("is_note", "descending"), ("owner", "ascending")]
        )
        bodies = sorted_messages["body"].combine_chunks()
        return build_results(dict(np.load(BytesIO(bodies[0].as_py()))), bodies[1:])

    # Sort so that a retried task produces the same chunks.
    requests_df = rows.sortWithinPartitions(*KEY).mapInArrow(
        send_requests, MESSAGE_SCHEMA
    )
    num_tasks = min(num_owners, MAX_OWNER_TASKS)
    partitioned_df = requests_df.withColumn(
        "task", F.col("owner") % num_tasks
    ).repartitionById(num_tasks, "task")
    responses_df = partitioned_df.groupBy("task", "owner").applyInArrow(
        handle_requests, partitioned_df.schema
    )
    return responses_df.groupBy("sender").applyInArrow(handle_responses, schema)
