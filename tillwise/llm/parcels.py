"""Multi-stage shuffle that packs billions of small records into a few large rows.

An all-to-all shuffle between n groups needs n^2 rows, which degrades to one row per record.
Instead, each group sends to at most `fan_out` intermediate groups, which merge and forward their
input. Each stage resolves one digit of the destination and produces O(n) rows.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillwise.llm.batches import to_binary_array, flatten, runs


def pack_shuffle_blocks(
    groups: GroupedData,
    emit_records: Callable[[pa.Table], np.ndarray],
    record: np.dtype,
    destination_field: str,
    num_destinations: int,
    fan_out: int,
) -> DataFrame:
    """Pack each integer-keyed group's records into blocks, with `destination_field` as `stop`.

    Fields are stored in separate columns, so near-constant ones compress to almost nothing.
    """
    schema = ", ".join(["stop long", *(f"{field} binary" for field in record.names)])
    spans = [1]
    while spans[0] * fan_out < num_destinations:
        spans.insert(0, spans[0] * fan_out)

    def make_stage(
        read_records: Callable[[pa.Table], np.ndarray], span: int
    ) -> Callable:
        def route_records(key: tuple, rows: pa.Table) -> pa.Table:
            records = read_records(rows)
            # Spread the records for `span` adjacent destinations evenly over `span` shuffle keys.
            shuffle_keys = (
                records[destination_field].astype(np.int64) // span * span
                + key[0].as_py() % span
            )
            order = np.argsort(shuffle_keys, kind="stable")
            offsets = runs(shuffle_keys[order])
            fields = {
                field: to_binary_array(records[field][order], offsets)
                for field in record.names
            }
            return pa.table({"stop": shuffle_keys[order[offsets[:-1]]], **fields})

        return route_records

    blocks = groups.applyInArrow(make_stage(emit_records, spans[0]), schema)
    for span in spans[1:]:
        stage = make_stage(partial(unpack, record=record), span)
        blocks = blocks.groupBy("stop").applyInArrow(stage, schema)
    return blocks


def unpack(parcels: pa.Table, record: np.dtype) -> np.ndarray:
    fields = [flatten(parcels[field], record[field])[0] for field in record.names]
    return np.rec.fromarrays(fields, record).view(np.ndarray)
