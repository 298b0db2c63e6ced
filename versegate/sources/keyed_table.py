"""Merge-on-read upserts for Parquet tables that keep the best-ranked row per key.

Each load is appended as a new *segment*, so its write cost depends only on its own size. Rows are
deduplicated at read time. When there are too many segments, the newest are compacted into one. An
older segment is included only once the newer ones add up to about its size, so a large table is
rewritten when it has doubled rather than on every update.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from versegate.sources.notes import read_state_file, write_note
from versegate.sources.tables import read_columns, store, create_summary_table

log = logging.getLogger(__name__)

MAX_SEGMENTS = 12

_LOAD_SCHEMA = "struct<version: bigint, name: string>"


class Segment(NamedTuple):
    """A Parquet folder with one row per key. Its ``slot`` can be reused after compaction."""

    slot: int
    n_rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the lowest (or highest) ``rank`` for each key.

    Ranking does not depend on load order, so a failed load is safe to retry. A segment becomes
    visible only once it is committed to a manifest, so an uncommitted load changes nothing.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    rank: Sequence[str]
    highest_wins: bool = False
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the best-ranked row per key, with ``inserted_in`` and ``updated_in`` load names."""
        first_load = col("first_load")
        row_load = col("own_load")
        audit_cols = {
            "inserted_in": first_load["name"],
            "updated_in": when(row_load != first_load, row_load["name"]),
        }
        return (
            self._winners(self._state()[1])
            .withColumns(audit_cols)
            .drop("first_load", "own_load")
        )

    def upsert(self, rows: DataFrame, load_name: str) -> None:
        """Upsert rows, which must have unique keys. Existing rows are read only for compaction."""
        version, segments = self._state()
        load_info = struct(lit(version), lit(load_name)).cast(_LOAD_SCHEMA)
        new_segment = self._write(
            rows.withColumns({"first_load": load_info, "own_load": load_info}), segments
        )
        log.info("%s, load %s: %d rows", self.path, load_name, new_segment.n_rows)
        if new_segment.n_rows:
            segments = self._publish(version + 1, [*segments, new_segment])
            if len(segments) > MAX_SEGMENTS:
                start = _find_compaction_start(segments)
                compacted_df = self._winners(segments[start:]).hint(
                    "rebalance", *self.key
                )
                self._publish(
                    version + 2,
                    [*segments[:start], self._write(compacted_df, segments)],
                )

    def _state(self) -> tuple[int, list[Segment]]:
        """Return the version and segments from the latest valid manifest.

        Commits alternate between two manifest files, so one stays intact if a write is interrupted.
        """
        manifests = (
            read_state_file(self.spark, f"{self.path}/segments-{i}.json")
            for i in (0, 1)
        )
        latest = max(manifests, key=lambda manifest: manifest.get("version", 0))
        return latest.get("version", 0), [
            Segment(*entry) for entry in latest.get("segments", [])
        ]

    def _publish(self, version: int, segments: list[Segment]) -> list[Segment]:
        manifest = {"version": version, "segments": segments}
        write_note(self.spark, f"{self.path}/segments-{version % 2}.json", manifest)
        return segments

    def _write(self, rows: DataFrame, active_segments: Sequence[Segment]) -> Segment:
        used_slots = {segment.slot for segment in active_segments}
        slot = next(candidate for candidate in count() if candidate not in used_slots)
        return Segment(slot, store(rows, self._folder(slot), self.partition_by).count())

    def _folder(self, slot: int) -> str:
        return f"{self.path}/segment-{slot}"

    def _winners(self, segments: Sequence[Segment]) -> DataFrame:
        """Merge segments, keeping the best-ranked row per key.

        Rows in the base (oldest and largest) segment are aggregated only if their key also appears
        in a later segment.
        """
        schema = f"{self.schema}, first_load {_LOAD_SCHEMA}, own_load {_LOAD_SCHEMA}"
        segment_dfs = [
            read_columns(self.spark, self._folder(slot), schema) for slot, _ in segments
        ]
        base_df, *delta_dfs = segment_dfs or [
            create_summary_table(self.spark, [], schema)
        ]
        if not delta_dfs:
            return base_df
        updates_df = reduce(DataFrame.union, delta_dfs)
        key_cols = list(self.key)
        join_condition = [
            base_df[name].eqNullSafe(updates_df[name]) for name in key_cols
        ]
        candidates_df = base_df.join(updates_df, join_condition, "left_semi").union(
            updates_df
        )

        null_sort_key, best_by, sign = (isnull, min_by, 1)
        if self.highest_wins:
            null_sort_key, best_by, sign = (isnotnull, max_by, -1)
        sort_keys = (
            expr for name in self.rank for expr in (null_sort_key(name), col(name))
        )
        row = struct(*base_df.drop(*key_cols, "first_load").columns)
        best_row = best_by(
            row, struct(*sort_keys, sign * col("own_load.version"))
        ).alias("row")
        aggregated_df = candidates_df.groupBy(key_cols).agg(
            best_row, F.min("first_load").alias("first_load")
        )
        deduplicated_df = aggregated_df.select(*key_cols, "row.*", "first_load")
        return base_df.join(updates_df, join_condition, "left_anti").unionByName(
            deduplicated_df
        )


def _find_compaction_start(segments: Sequence[Segment]) -> int:
    """Return the index of the oldest segment that is no larger than all later segments combined.

    If there is none, use the segment with the lowest ratio of its size to that total.
    """
    sizes = [segment.n_rows for segment in segments]
    return min(
        range(len(sizes) - 1), key=lambda i: max(sizes[i] / sum(sizes[i + 1 :]), 1)
    )
