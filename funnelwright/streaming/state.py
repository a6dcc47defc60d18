"""Stateful streaming operators. Spark manages their state and checkpoints it with each micro-batch.

Duplicates and corrections can arrive arbitrarily late, so no watermark expires the state. State is stored off-heap in
RocksDB, and each checkpoint contains only that batch's changes.
"""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from funnelwright.operators.reshape import alias_columns, union_by_name

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

WEIGHT_COL = "weight"

# A Python call costs far more than a key update, so 2 ** 6 consecutive keys share one call and one state store entry.
_BLOCK_BITS = 6


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, however late duplicates arrive. Rows with the same key must be identical.

    Spark sends all duplicates of a key to one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def changelog(
    versions: DataFrame,
    key: str,
    order_by: Sequence[Column],
    columns: Sequence[Column | str],
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return a changelog of each key's top-ranked version, as rows of `columns` with a signed `weight`.

    `key` must be a non-null integer column. Its `versions` are ranked by the integer or string columns in `order_by`,
    ascending with nulls last. A superseded version is retracted with a negative weight, so a weighted sum over the
    changelog equals the sum over the current versions, even though a streaming aggregation can only add rows.

    If a `facts` stream is given, the changelog tracks its inner join with the current versions and includes its
    columns. Either side may arrive first, and a new top-ranked version is joined to all existing facts for its key.
    The state holds a count per distinct fact for each key, so `facts` should only have low-cardinality columns, such
    as a date. Both streams are pre-aggregated before the shuffle.
    """
    sort_keys = [expr for column in order_by for expr in (column.isNull(), column)]
    rank_struct = F.struct(
        *(expr.alias(f"part_{i}") for i, expr in enumerate(sort_keys))
    )
    input_df = versions.select(
        alias_columns(
            key=key,
            rank=rank_struct,
            row=_to_json(*columns),
            fact=F.lit(None).cast("string"),
        )
    )
    decoded_cols = {"row": F.from_json("row", versions.select(*columns).schema)}
    if facts is not None:
        fact_values_df = facts.drop(key)
        input_df = union_by_name(
            [
                input_df,
                facts.select(
                    alias_columns(key=key, fact=_to_json(*fact_values_df.columns))
                ),
            ]
        )
        decoded_cols["fact"] = F.from_json("fact", fact_values_df.schema)
    is_join = facts is not None

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_json = state.get[0] if state.exists else "{}"
        entries = json.loads(stored_json)
        weights = Counter()
        for partial_entries in (
            json.loads(payload) for pdf in pdfs for payload in pdf["entries"]
        ):
            for entry_key, entry_update in partial_entries.items():
                weights.subtract(_entry_row_counts(entries.get(entry_key), is_join))
                _update_state_entry(entries, entry_key, *entry_update)
                weights.update(_entry_row_counts(entries[entry_key], is_join))
        if (updated_json := json.dumps(entries, separators=(",", ":"))) != stored_json:
            state.update((updated_json,))
        if changes := [(*pair, weight) for pair, weight in weights.items() if weight]:
            yield pd.DataFrame(changes, columns=["row", "fact", WEIGHT_COL])

    blocks = input_df.mapInArrow(
        _pre_aggregate_partition, "block long, entries string"
    ).groupBy("block")
    output_schema = f"row string, fact string, {WEIGHT_COL} long"
    changes_df = blocks.applyInPandasWithState(
        update_state,
        output_schema,
        "entries string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.withColumns(decoded_cols).select(
        *(f"{name}.*" for name in decoded_cols), WEIGHT_COL
    )


def _to_json(*columns: Column | str) -> Column:
    return F.to_json(F.struct(*columns))


def _pre_aggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each Arrow batch to one row per block of keys, serialized in the same format as the state."""
    for batch in batches:
        blocks = defaultdict(dict)
        for key, rank, row, fact in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            _update_state_entry(
                blocks[key >> _BLOCK_BITS],
                key,
                rank and list(rank.values()),
                row,
                {fact: 1} if fact else {},
            )
        entries = pa.array(map(json.dumps, blocks.values()), pa.string())
        yield pa.record_batch(
            {"block": pa.array(list(blocks), pa.int64()), "entries": entries}
        )


def _update_state_entry(
    entries: dict,
    key: int | str,
    rank: list | None,
    row: str | None,
    facts: dict[str, int],
) -> None:
    """Upsert a key's state entry in place, keeping the top-ranked version's rank and row and adding the fact counts."""
    entry = entries.setdefault(key, [None, None, {}])
    if rank is not None and (entry[0] is None or rank < entry[0]):
        entry[:2] = rank, row
    for fact, count in facts.items():
        entry[2][fact] = entry[2].get(fact, 0) + count


def _entry_row_counts(
    entry: list | None, is_join: bool
) -> dict[tuple[str, str | None], int]:
    _, row, facts = entry or (None, None, {})
    if row is None:
        return {}
    return (
        {(row, fact): count for fact, count in facts.items()}
        if is_join
        else {(row, None): 1}
    )
