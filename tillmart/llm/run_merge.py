"""Distributed k-way merge of sorted runs of lines, using loser trees.

A run is a sequence of blocks, each a row with the ``run`` number and an array of sorted ``lines``. A pass merges up to
``fan_in`` runs into one. It is range-partitioned on the first line of every nth block, so a task reads a bounded number
of blocks regardless of key skew, and lines are never re-sorted. Lines must be distinct.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.steps import with_running_totals
from tillmart.storage.scratch import materialize

BLOCK_SCHEMA = "run bigint, lines array<string>"


@dataclass(frozen=True)
class MergeConfig:
    """Merge settings. A task merges ``range_blocks`` blocks of up to ``block_lines`` lines, plus one block per run."""

    fan_in: int = 256
    block_lines: int = 128
    range_blocks: int = 256


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs of non-None values, with one comparison per level of a tournament tree.

    Each internal node stores the loser of its comparison. When the winning run advances, only the path from its leaf
    to the root is recomputed. The merge is stable: equal values are yielded in run order.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)

    def read_next(run_idx: int) -> tuple:
        value = next(iterators[run_idx], None)
        return value is None, value, run_idx

    winners = [None] * num_runs + [read_next(run_idx) for run_idx in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        yield winner[1]
        node = (num_runs + winner[2]) // 2
        winner = read_next(winner[2])
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def split_into_blocks(
    run_id: int, lines: Iterable[str], config: MergeConfig
) -> pa.RecordBatch:
    """Split a run's sorted lines into blocks, one block per row."""
    remaining = iter(lines)
    blocks = list(iter(lambda: list(islice(remaining, config.block_lines)), []))
    return pa.record_batch(
        [pa.repeat(run_id, len(blocks)), pa.array(blocks, pa.list_(pa.string()))],
        ["run", "lines"],
    )


def _merge_pass(blocks: DataFrame, config: MergeConfig) -> DataFrame:
    def merge_range(table: pa.Table) -> pa.Table:
        merged_run_id, low, high = (
            table[name][0].as_py() for name in ("merged", "low", "high")
        )

        def slice_to_range(lines: list[str]) -> list[str]:
            return lines[
                bisect_left(lines, low or "") : (
                    len(lines) if high is None else bisect_left(lines, high)
                )
            ]

        sorted_blocks = sorted(
            zip(table["run"].to_pylist(), table["lines"].to_pylist(), strict=True)
        )
        runs = [
            list(chain(*(slice_to_range(lines) for _, lines in run)))
            for _, run in groupby(sorted_blocks, itemgetter(0))
        ]
        return pa.table(
            split_into_blocks(merged_run_id, loser_tree_merge(runs), config)
        )

    blocks = blocks.withColumns(
        {"merged": F.floor(F.col("run") / config.fan_in), "head": F.col("lines")[0]}
    )
    endpoint_cols = F.posexplode(F.array("head", F.element_at("lines", -1))).alias(
        "is_tail", "line"
    )
    is_head = F.col("is_tail") == 0
    head_idx = F.col("heads") - 1
    endpoints = with_running_totals(
        blocks.select("merged", "head", endpoint_cols),
        ["merged", "line", "is_tail"],
        heads=is_head,
    )
    endpoints = endpoints.withColumn("range", F.floor(head_idx / config.range_blocks))
    splitters = endpoints.where(is_head & (head_idx % config.range_blocks == 0))
    block_ranges = endpoints.groupBy("merged", "head").agg(
        F.sequence(F.min("range"), F.max("range")).alias("ranges")
    )
    tasks = block_ranges.select("merged", "head", F.explode("ranges").alias("range"))
    for name, offset in (("low", 0), ("high", 1)):
        bounds = splitters.select(
            "merged",
            (F.col("range") - offset).alias("range"),
            F.col("line").alias(name),
        )
        tasks = tasks.join(bounds, ["merged", "range"], "left")
    assigned_blocks = blocks.join(tasks, ["merged", "head"]).drop("head")
    return materialize(
        assigned_blocks.groupBy("merged", "range").applyInArrow(
            merge_range, BLOCK_SCHEMA
        )
    )


def merge_runs(
    blocks: DataFrame, num_runs: int, config: MergeConfig = MergeConfig()
) -> DataFrame:
    """Merge materialized runs numbered below ``num_runs``, returning each ``line`` with its 1-based ``position``."""
    if config.fan_in < 2:
        raise ValueError("a merge needs a fan-in of two or more")
    while num_runs > 1:
        blocks = _merge_pass(blocks, config)
        num_runs = -(-num_runs // config.fan_in)
    blocks_with_totals = with_running_totals(
        blocks, [F.col("lines")[0]], filled=F.size("lines")
    )
    lines = blocks_with_totals.select("*", F.posexplode("lines").alias("at", "line"))
    return lines.select(
        (F.col("filled") - F.size("lines") + F.col("at") + 1).alias("position"), "line"
    )
