"""A `groupBy` and join-back for keys too numerous to shuffle as individual rows, such as one per word.

Each block of documents sends one packed request row to each shard of the key space. Responses preserve request
order, so they carry neither keys nor positions and each key costs only a few bytes. When a high shard count would
make payloads tiny, requests are routed through relays that batch the keys of many blocks.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    bounds_of,
    mark_run_starts,
    stable_argsort,
    restore_order,
)
from fleetlens.scratch import ScratchStorage
from fleetlens.session import get_shuffle_partitions

FAN_OUT_CONF = "spark.fleetlens.llm.fanOut"
DEFAULT_FAN_OUT = 512

Columns = Sequence[np.ndarray]
# Task startup costs about as much as processing one shard.
_GROUPS_PER_TASK = 8
# A request holds its sender (`block`), its receiver (`shard`) and the `lowest` shard it has keys for.
# The response carries the same values.
_MESSAGES = "block long, shard long, lowest long, payload binary"


def pack(columns: Columns, bounds: Sequence[int]) -> list[bytes]:
    """Serialize integer columns into one compressed payload per row range between consecutive `bounds`.

    Values are split into byte planes, so sorted values compress well and all-zero high-order planes are omitted.
    """
    planes, type_specs = [], []
    for column in map(np.ascontiguousarray, columns):
        width = (
            int(column.view(f"u{column.itemsize}").max(initial=1)).bit_length() + 7
        ) // 8
        planes += [
            column.view(np.uint8)[byte_index :: column.itemsize]
            for byte_index in range(width)
        ]
        type_specs.append(f"{column.dtype.str}{width}")
    header, planes, compress = (
        f"{' '.join(type_specs)};".encode(),
        np.stack(planes),
        zstandard.ZstdCompressor(1).compress,
    )
    return [
        header + compress(planes[:, start:end].flatten())
        for start, end in zip(bounds, bounds[1:])
    ]


def unpack(payloads: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Deserialize payloads with matching dtypes into concatenated columns and the row bounds of each payload."""
    chunks = []
    decompress = zstandard.ZstdDecompressor().decompress
    for header, _, body in (payload.partition(b";") for payload in payloads):
        widths = [int(type_spec[3:]) for type_spec in header.split()]
        chunks.append(
            (widths, np.frombuffer(decompress(body), np.uint8).reshape(sum(widths), -1))
        )
    bounds = bounds_of([planes.shape[1] for _, planes in chunks])

    columns = [
        np.zeros(bounds[-1], type_spec[:3].decode()) for type_spec in header.split()
    ]
    for index, column in enumerate(columns):
        column_planes = np.zeros(
            (max(widths[index] for widths, _ in chunks), len(column)), np.uint8
        )
        for (widths, planes), start, end in zip(
            chunks, bounds.tolist(), bounds[1:].tolist()
        ):
            column_planes[: widths[index], start:end] = planes[
                sum(widths[:index]) : sum(widths[: index + 1])
            ]
        for byte_index, plane in enumerate(column_planes):
            column.view(np.uint8)[byte_index :: column.itemsize] = plane
    return columns, bounds


def exchange(
    blocks: DataFrame,
    build_request: Callable[[bytes], Columns],
    build_response: Callable[..., Columns],
    shard_count: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Run the exchange and return the materialized responses for each `block`, to be read with `unpack_responses`.

    `build_request` maps a block's `payload` to ascending shard ids and their associated columns. `build_response`
    receives these arrays for an entire shard and returns columns with one output row per input row.
    """
    fan_out = int(blocks.sparkSession.conf.get(FAN_OUT_CONF, str(DEFAULT_FAN_OUT)))
    hops = max(1, math.ceil(math.log(shard_count, fan_out)))
    # Each hop routes a key to a shard within the range of `span` shards that contains its destination.
    spans = [
        math.ceil(shard_count ** (1 / hops)) ** remaining_hops
        for remaining_hops in reversed(range(hops))
    ]

    def route_requests(sender: int, columns: Columns, span: int) -> pa.Table:
        bounds = [
            0,
            *np.flatnonzero(mark_run_starts(columns[0] // span))[1:].tolist(),
            len(columns[0]),
        ]
        min_shards = (
            columns[0][bounds[:-1]].astype(np.int64)
            if bounds[-1]
            else np.zeros(1, np.int64)
        )
        range_start = min_shards // span * span
        receivers = range_start + xxhash.xxh32_intdigest(
            str(sender).encode()
        ) % np.minimum(span, shard_count - range_start)
        return _pack_messages(
            {
                "block": [sender] * len(min_shards),
                "shard": receivers,
                "lowest": min_shards,
            },
            columns,
            bounds,
        )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers run a full GC after each of the many short tasks; freezing excludes loaded modules from those scans.
        if not gc.get_freeze_count():
            gc.freeze()
        for batch in batches:
            for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                yield from route_requests(
                    block, build_request(payload.as_py()), spans[0]
                ).to_batches()

    def handle_requests(asked: pa.Table) -> pa.Table:
        columns, bounds = _unpack_messages(asked)
        return _pack_messages(asked, build_response(*columns), bounds)

    def compute_responses(messages: DataFrame, remaining_spans: list[int]) -> DataFrame:
        if not remaining_spans:
            return scratch.store(
                group_round_robin(messages, "shard", shard_count).applyInArrow(
                    handle_requests, _MESSAGES
                )
            )

        def forward_requests(asked: pa.Table) -> pa.Table:
            columns = _unpack_messages(asked.sort_by("block"))[0]
            order = stable_argsort(columns[0])
            return route_requests(
                asked["shard"][0].as_py(),
                [column[order] for column in columns],
                remaining_spans[0],
            )

        relay_requests = scratch.store(messages)
        next_hop_responses = compute_responses(
            group_round_robin(relay_requests, "shard", shard_count).applyInArrow(
                forward_requests, _MESSAGES
            ),
            remaining_spans[1:],
        )
        cogrouped = group_for_cogroup(relay_requests, "shard").cogroup(
            group_for_cogroup(next_hop_responses, "block")
        )
        responses = scratch.store(cogrouped.applyInArrow(_route_responses, _MESSAGES))
        scratch.drop(relay_requests, next_hop_responses)
        return responses

    return compute_responses(
        blocks.select("block", "payload").mapInArrow(emit_requests, _MESSAGES),
        spans[1:],
    )


def unpack_responses(replies: pa.Table) -> list[np.ndarray]:
    """Return the response columns for one block, in request order."""
    return _unpack_messages(replies.sort_by("lowest"))[0]


def group_round_robin(df: DataFrame, key: str, group_count: int) -> GroupedData:
    """Group by an integer `key` below `group_count`, assigning groups to partitions round-robin to avoid hash skew."""
    keyed = df.withColumn(key, F.col(key).cast("int"))
    target_partitions = max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(group_count / _GROUPS_PER_TASK),
    )
    return keyed.repartitionById(
        min(group_count, target_partitions, get_shuffle_partitions(df)), F.col(key)
    ).groupBy(key)


def group_for_cogroup(df: DataFrame, key: str) -> GroupedData:
    """Group one side of a cogroup, aliasing columns to avoid ambiguous references when both sides share lineage."""
    return df.select(*(F.col(name).alias(name) for name in df.columns)).groupBy(key)


def _route_responses(asked: pa.Table, replies: pa.Table) -> pa.Table:
    """Route the responses a relay received back to the senders of the requests."""
    asked = asked.sort_by("block")
    columns, bounds = _unpack_messages(asked)
    order = stable_argsort(columns[0])
    response_columns = [
        restore_order(column, order) for column in unpack_responses(replies)
    ]
    return _pack_messages(asked, response_columns, bounds)


def _unpack_messages(messages: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    return unpack(messages["payload"].to_pylist())


def _pack_messages(
    addresses: pa.Table | dict, columns: Columns, bounds: Sequence[int]
) -> pa.Table:
    schema = pa.schema(
        {
            "block": pa.int64(),
            "shard": pa.int64(),
            "lowest": pa.int64(),
            "payload": pa.binary(),
        }
    )
    return pa.table(
        [*(addresses[name] for name in schema.names[:-1]), pack(columns, bounds)],
        schema=schema,
    )
