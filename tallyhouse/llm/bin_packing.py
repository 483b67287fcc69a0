"""Distributed bin packing, with a lower bound and optimality gap for each partition."""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import distinct, lengths_to_offsets
from tallyhouse.operators.frames import union_by_name
from tallyhouse.scratch import materialize

# Number of Fekete-Schepers staircase functions to evaluate when computing the lower bound.
NUM_DUAL_FEASIBLE_FUNCTIONS = 20

_PACKED_SCHEMA = """
    item bigint, length bigint, bin bigint, offset bigint, room bigint, partition bigint, bins bigint, bound bigint
"""


@dataclass(frozen=True)
class PackingResult:
    """Item placements, plus the `bins` used, lower `bound` and optimality `gap` per `exchange` and `partition`."""

    placements: DataFrame
    certificates: DataFrame


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms lengths so that any items that fit in a bin still fit. The transformed
    total therefore also gives a valid bound, often tighter than the original total (Fekete and Schepers, 2001).
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cum_volume = lengths_to_offsets(sizes * counts)
    cum_count = lengths_to_offsets(counts)
    # Items below a threshold count as zero; items larger than capacity minus the threshold count as a full bin.
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    bounds = [
        np.max(
            cum_count[-1]
            - cum_count[large_start]
            - (cum_volume[small_end] - cum_volume[large_start]) // capacity
        )
    ]
    for steps in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        rounded = np.where(remainder == 0, steps * sizes, quotient * capacity)
        bounds.append(-(-(rounded @ counts) // (steps * capacity)))
    return int(max(bounds))


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, longest first, into the fullest bin that can hold it.

    Returns each item's bin ID (the index of the first item placed in that bin) and its offset within the bin.
    """
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, residual = item, capacity
        if (best_fit_index := bisect_left(residuals, length)) < len(residuals):
            residual = residuals[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_index], bins_by_residual[residual]
        bin_ids[item], offsets[item] = bin_id, capacity - residual
        if residual - length not in bins_by_residual:
            insort(residuals, residual - length)
        bins_by_residual.setdefault(residual - length, []).append(bin_id)
    return bin_ids, offsets


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole bins, keeping the existing packing if the new one needs more bins."""
    partition = partition.sort_by("item")
    items, lengths, bins, offsets = (
        partition[name].to_numpy() for name in ("item", "length", "bin", "offset")
    )
    first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
        bins = items[first_item_indices]
        offsets = new_offsets
    unique_bins, bin_indices = distinct(bins)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "bin": bins,
            "offset": offsets,
            "room": capacity
            - np.bincount(bin_indices, lengths).astype(np.int64)[bin_indices],
            "partition": partition["partition"],
            "bins": np.full(len(items), len(unique_bins)),
            "bound": np.full(len(items), bin_count_lower_bound(lengths, capacity)),
        }
    )


def pack_items(
    items: DataFrame, capacity: int, partition_items: int = 25_000, exchanges: int = 3
) -> PackingResult:
    """Assign each `item` a `bin` and a contiguous `offset`. Items must be unique, with `length` from 1 to `capacity`.

    Items are hashed into partitions of about `partition_items`, each packed by best-fit decreasing. Full bins are
    final, as are partitions that meet their lower bound and are therefore optimal. The remaining bins are randomly
    repartitioned and repacked, up to `exchanges` times. Bins move intact and worse packings are rejected, so the
    total bin count never increases. `items` is read twice, so pass a stored or materialized DataFrame.
    """
    pending = items.select("item", "length", *alias_columns(bin="item", offset="0L"))
    finalized, certificates = [], []
    for exchange in range(exchanges + 1):
        num_partitions = max(1, math.ceil(pending.count() / partition_items))
        partitioned = pending.withColumn(
            "partition",
            F.pmod(F.xxhash64("bin", F.lit(exchange)), F.lit(num_partitions)),
        )
        packed = materialize(
            partitioned.groupBy("partition").applyInArrow(
                lambda table: _repack_partition(table, capacity), _PACKED_SCHEMA
            )
        )
        certificates.append(
            packed.select(
                *alias_columns(exchange=F.lit(exchange)), "partition", "bins", "bound"
            ).distinct()
        )
        if num_partitions == 1 or exchange == exchanges:
            finalized.append(packed)
            break
        is_improvable = F.expr("bins > bound AND room > 0")
        finalized.append(packed.filter(~is_improvable))
        pending = packed.filter(is_improvable).select(*pending.columns)
    return PackingResult(
        union_by_name(finalized).select("item", "bin", "offset"),
        union_by_name(certificates).withColumn("gap", F.expr("bins - bound")),
    )
