"""Sliding window sums in a single shuffle, for data that is sparse across keys and time.

When most slots contain only a row or two, Spark's partial aggregation barely reduces the data, and
every row is hashed again for each of its windows. Here each task pre-aggregates its slots in Arrow
and packs them into arrays for the shuffle: one row per time block and key group.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabcarbon.session import register_pickle_by_value
from cabcarbon.sizing import splits_of

SLOTS_PER_BLOCK = 1024
SPLITS_PER_GROUP = 16
ROWS_PER_PASS = 1 << 18

register_pickle_by_value(__name__)


def sliding_sums(
    df: DataFrame, window_size: int, weight_col: str, min_weight: float
) -> DataFrame:
    """Sum the value columns per ``key`` over windows of ``window_size`` slots starting at ``slot``.

    The first two columns must be ``key`` and ``slot``, both non-null bigints; the rest must be
    bigints or doubles. Windows are omitted if they are empty or their sum of ``weight_col`` is
    below ``min_weight``. The number of key groups scales with the size of the input files.
    """
    columns = df.columns
    num_groups = 1 + splits_of(df) // SPLITS_PER_GROUP

    def sum_by_key_and_slot(table: pa.Table) -> pa.Table:
        grouped = table.group_by(["key", "slot"], use_threads=False)
        return grouped.aggregate(
            [(name, "sum") for name in columns[2:]]
        ).rename_columns(columns)

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots in map(sum_by_key_and_slot, _rebatch(batches)):
            slot_ids = slots["slot"].to_numpy()
            # The first slots of a block also belong to windows that start in the previous block.
            overlap = np.flatnonzero(slot_ids % SLOTS_PER_BLOCK < window_size - 1)
            blocks = (
                np.append(slot_ids, slot_ids[overlap] - SLOTS_PER_BLOCK)
                // SLOTS_PER_BLOCK
            )
            slots = pa.concat_tables([slots, slots.take(overlap)]).append_column(
                "block", [blocks]
            )
            slots = slots.append_column("group", [slots["key"].to_numpy() % num_groups])
            grouped = slots.group_by(["block", "group"], use_threads=False)
            packed = grouped.aggregate([(name, "list") for name in columns])
            yield from packed.rename_columns(["block", "group", *columns]).to_batches()

    def sum_windows(block_rows: pa.Table) -> pa.Table:
        slots = pa.table({name: pc.list_flatten(block_rows[name]) for name in columns})
        starts = slots["slot"].to_numpy()[:, None] - np.arange(window_size)
        in_block = starts // SLOTS_PER_BLOCK == block_rows["block"][0].as_py()
        windows = sum_by_key_and_slot(
            slots.take(in_block.nonzero()[0]).set_column(1, "slot", [starts[in_block]])
        )
        return windows.filter(~(windows[weight_col].to_numpy() < min_weight))

    array_fields = ", ".join(f"`{name}` array<{dtype}>" for name, dtype in df.dtypes)
    packed = df.mapInArrow(pack_blocks, f"block bigint, group bigint, {array_fields}")
    return packed.groupBy("block", "group").applyInArrow(
        sum_windows, df.schema.toNullable()
    )


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_PASS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
