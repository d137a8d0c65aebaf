"""Keyed stateful operators backed by Spark's state store. Each emits output for a key only when it changes.

All operators pre-aggregate by key before the shuffle, so a hot key sends its task only a few rows per input batch.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from lotatlas.functions.columns import ColumnOrName

Rows = list[dict]
# Reduces rows to a smaller, equivalent list. Folding partial results must equal folding all rows at once.
FoldFunction = Callable[[Rows], Rows]
# Takes a key's state before and after folding in a batch, and returns the rows to store and the rows to emit.
StateUpdateFunction = Callable[[Rows, Rows], tuple[Rows, Iterable[dict]]]
# Maximum number of state rows in `fold_by_key`. Must not change when resuming from an existing checkpoint.
KEY_GROUPS = 1 << 15


def emit_max_row_updates(
    rows: DataFrame, by: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Emit each key's maximum row by `order`, only in the batch where that row arrives. Use with update output mode.

    An aggregation emits every key a batch touches, so the batch timestamp is used to filter out unchanged maxima.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    timestamped_df = rows.withColumn("_batch_time", batch_time)
    max_row = F.max_by(
        F.struct(*timestamped_df.columns), F.struct(*order, -F.col("_batch_time"))
    )
    max_rows_df = timestamped_df.groupBy(*by).agg(max_row.alias("_winner"))
    return (
        max_rows_df.where(F.col("_winner._batch_time") == batch_time)
        .select("_winner.*")
        .drop("_batch_time")
    )


def _group_by_key(keys: list[str], rows: list[str]) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for key, row in zip(keys, rows):
        groups[key].append(row)
    return groups


def _parse_json_rows(rows: list[str]) -> Rows:
    return json.loads(f"[{','.join(rows)}]")


def _fold_partition(
    fold: FoldFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        output_keys, output_rows = [], []
        for key, rows in _group_by_key(
            batch["key"].to_pylist(), batch["row"].to_pylist()
        ).items():
            folded_rows = (
                rows
                if len(rows) == 1
                else [json.dumps(row) for row in fold(_parse_json_rows(rows))]
            )
            output_keys += [key] * len(folded_rows)
            output_rows += folded_rows
        yield pa.record_batch(
            {
                "key": pa.array(output_keys, pa.string()),
                "row": pa.array(output_rows, pa.string()),
            }
        )


def fold_by_key(
    rows: DataFrame,
    by: Sequence[str],
    fold: FoldFunction,
    step: StateUpdateFunction,
    output_schema: StructType | str,
) -> DataFrame:
    """Aggregate each key's rows into state with `fold`, and emit `step`'s output on change. Use with append output mode.

    Both callbacks receive rows as dicts of JSON values, and the state is stored as JSON too. Passing a state row to
    Python costs far more than folding a key, so keys are hashed into `KEY_GROUPS` state rows. Only the keys present
    in a batch are folded.
    """

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_by_key = json.loads(state.get[0]) if state.exists else {}
        before = {}
        after = {}
        for pdf in pdfs:
            for key, new_rows in _group_by_key(
                pdf["key"].tolist(), pdf["row"].tolist()
            ).items():
                if key not in before:
                    after[key] = before[key] = (
                        json.loads(state_by_key[key]) if key in state_by_key else []
                    )
                after[key] = fold([*after[key], *_parse_json_rows(new_rows)])
        changed_keys = [key for key in after if after[key] != before[key]]
        changes = []
        for key in changed_keys:
            state_rows, output_rows = step(before[key], after[key])
            changes += map(json.dumps, output_rows)
            if state_rows:
                state_by_key[key] = json.dumps(state_rows)
            else:
                state_by_key.pop(key, None)
        if changed_keys:
            state.update((json.dumps(state_by_key),))
            yield pd.DataFrame({"row": changes}, dtype=object)

    key_json, row_json = (
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        for columns in (by, rows.columns)
    )
    encoded_df = rows.select(key_json.alias("key"), row_json.alias("row"))
    folded_df = encoded_df.mapInArrow(
        partial(_fold_partition, fold), "key string, row string"
    )
    grouped = folded_df.withColumn(
        "group", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS))
    ).groupBy("group")
    changes_df = grouped.applyInPandasWithState(
        update_state, "row string", "keys string", "append", GroupStateTimeout.NoTimeout
    )
    return changes_df.select(F.inline(F.array(F.from_json("row", output_schema))))


def _get_latest_members(rows: Rows) -> Rows:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row["is_shared"],
            row["member"],
            row["version"],
            row["value"] is not None,
        ),
    )
    return list(
        {(row["is_shared"], row["member"]): row for row in sorted_rows}.values()
    )


def _diff_members(before: Rows, after: Rows) -> tuple[Rows, Iterable[dict]]:
    active_rows = [row for row in after if row["value"] is not None]
    shared_before, shared_after = (
        [row for row in rows if row["is_shared"]] for rows in (before, active_rows)
    )
    previous_rows = {row["member"]: row for row in before if not row["is_shared"]}
    shared_changed = shared_after != shared_before
    affected_rows = (
        row
        for row in active_rows
        if not row["is_shared"]
        and (shared_changed or row != previous_rows.get(row["member"]))
    )
    previous_values = {member: row["value"] for member, row in previous_rows.items()}
    return active_rows, (
        row | {"previous": previous_values.get(row["member"]), "shared": shared_after}
        for row in affected_rows
    )


def track_member_changes(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Maintain a small table of members per key, and emit those affected by each batch. Use with append output mode.

    Besides the key, `rows` must have a string `member`, an array `version`, a `value` and a boolean `is_shared`. The
    highest version of each member is kept, and a null value deletes the member. Tombstones are not retained, so a
    delete must not arrive before the row it deletes. A non-shared member is emitted whenever it or a shared member
    changes, with its `previous` value and all `shared` rows. This amounts to an incremental join of two changing tables.
    """
    extra_fields = StructField("previous", rows.schema["value"].dataType), StructField(
        "shared", ArrayType(rows.schema)
    )
    return fold_by_key(
        rows,
        by,
        _get_latest_members,
        _diff_members,
        StructType([*rows.schema, *extra_fields]),
    )


def join_members_with_shared(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like `track_member_changes`, for keys with at most one `shared` member and without the `previous` column.

    Use with update output mode. This is a native aggregation, so it runs no Python. Every non-shared row is retained
    in state, so send those rows only when they change.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    timestamped_df = rows.withColumns(
        {"is_present": F.col("value").isNotNull(), "age": -batch_time}
    )
    entry = F.struct("member", "version", "is_present", "age", "value")
    aggregated_df = timestamped_df.groupBy(*by).agg(
        F.max(F.when(F.col("is_shared"), entry)).alias("shared"),
        F.sort_array(F.collect_list(F.when(~F.col("is_shared"), entry))).alias(
            "entries"
        ),
    )

    def is_affected(member_entry: Column, index: Column) -> Column:
        is_latest = ~member_entry["member"].eqNullSafe(
            F.get("entries", index + 1)["member"]
        )
        return (
            is_latest
            & member_entry["is_present"]
            & (
                (member_entry["age"] == -batch_time)
                | (F.col("shared.age") == -batch_time)
            )
        )

    shared = F.when(
        F.col("shared.is_present"), F.col("shared").dropFields("is_present", "age")
    ).alias("shared")
    return aggregated_df.select(
        *by, F.inline(F.filter("entries", is_affected)), shared
    ).drop("is_present", "age")
