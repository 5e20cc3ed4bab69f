"""Exact, parallel evaluation of recurrences over each symbol's full history.

A recurrence carries state from row to row, so it cannot be expressed as a window function. It can still run as a
parallel prefix scan if the effect of a block of rows on any incoming state fits in a compact summary:

1. Summarize each block independently.
2. Scan each symbol's block summaries in order to compute the initial state of every block.
3. Replay each block independently from its initial state.
"""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Block = dict[str, np.ndarray]


class Recurrence(Protocol):
    """A stateful sequential computation. States and summaries are 1-D arrays; a symbol starts with an empty state."""

    state_type: str
    """The Spark element type of the state and summary arrays."""

    output: str
    """The DDL schema of the columns returned by `replay`."""

    def summarize(self, block: Block) -> np.ndarray:
        """Return the block summary that `advance` needs to update the state."""

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        """Return the state after a block, given its initial state and summary."""

    def replay(self, state: np.ndarray, block: Block) -> Block:
        """Compute the block's output rows from its initial state."""


def run_recurrence(
    df: DataFrame, block: Sequence[str], order: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Apply `recurrence` to each symbol's rows sorted by `order`, returning `symbol` and the output columns.

    The `block` columns must be non-decreasing in that order, and limit how many rows a task holds at once.
    The recurrence receives and returns timestamps as epoch microseconds.
    """
    keys = [*block, "symbol"]
    block_schema = StructType.fromDDL(
        f"{df.select(*keys).schema.toDDL()}, values array<{recurrence.state_type}>"
    )
    output_schema = StructType.fromDDL(f"symbol string, {recurrence.output}")
    block_arrow_schema = to_arrow_schema(block_schema)
    output_arrow_schema = to_arrow_schema(output_schema)

    def to_sorted_block(table: pa.Table) -> Block:
        table = table.drop_columns(keys).sort_by(
            [(name, "ascending") for name in order]
        )
        arrays = {name: table[name].to_numpy() for name in table.column_names}
        return {
            name: a.view(np.int64) if a.dtype.kind == "M" else a
            for name, a in arrays.items()
        }

    def summarize(table: pa.Table) -> pa.Table:
        summary = recurrence.summarize(to_sorted_block(table))
        return pa.table(
            [*table.select(keys)[:1].columns, [summary]], schema=block_arrow_schema
        )

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in block])
        states = [np.empty(0, np.int64)]
        for summary in table["values"].to_numpy()[:-1]:
            states.append(recurrence.advance(states[-1], summary))
        state_lists = [state.tolist() for state in states]
        return pa.table(
            [*table.select(keys).columns, state_lists], schema=block_arrow_schema
        )

    def replay(table: pa.Table, initial_state: pa.Table) -> pa.Table:
        columns = recurrence.replay(
            initial_state["values"].to_numpy()[0], to_sorted_block(table)
        )
        symbols = pa.repeat(
            initial_state["symbol"][0], len(next(iter(columns.values())))
        )
        return pa.table({"symbol": symbols, **columns}, schema=output_arrow_schema)

    # Both passes reuse this shuffle, so the upstream stages run only once.
    blocks = df.repartition(*keys).groupBy(*keys)
    initial_states = (
        blocks.applyInArrow(summarize, block_schema)
        .groupBy("symbol")
        .applyInArrow(scan, block_schema)
    )
    return blocks.cogroup(initial_states.groupBy(*keys)).applyInArrow(
        replay, output_schema
    )


def decayed_sums(values: np.ndarray, decays: np.ndarray) -> np.ndarray:
    """Compute `sums[k, t] = values[t] + decays[k] * sums[k, t - 1]` by recursive doubling, without a loop over t."""
    sums = np.tile(values, (len(decays), 1))
    shift = 1
    while shift < len(values):
        sums[:, shift:] += decays[:, None] ** shift * sums[:, :-shift]
        shift *= 2
    return sums
