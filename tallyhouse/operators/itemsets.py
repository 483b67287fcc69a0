"""Frequent itemset mining with a maximum itemset size, and association rules.

Itemsets are mined level by level with count distribution (Agrawal and Shafer, 1996): candidates are broadcast in
size-bounded blocks, and each task counts them in its local baskets, stored as one bitmap per item. The subsets of a
basket are never enumerated. Spark's FPGrowth has no size limit and would mine every subset that large baskets share.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import ratio, meets_min_share
from tallyhouse.operators.cooccurrence import Baskets, count_pairs
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import (
    LookupTable,
    lookup,
    join_lookup_tables,
    measure_table_sizes,
    tiled_join,
)
from tallyhouse.scratch import materialize

# Target size of each broadcast block of candidates. Each additional block costs another pass over the baskets.
BLOCK_BYTES = 64 << 20


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets of up to `max_size` (at least 2) items, as sorted `items` arrays with their `support`."""
    frequent_items = (
        baskets.postings.groupBy("item")
        .agg(*alias_columns(support="count(*)"))
        .filter(f"support >= {min_support}")
    )
    structs = ", ".join(
        f"struct(support_{side} AS support, item_{side} AS item)" for side in "ab"
    )
    pair_cols = alias_columns(
        items=f"array(least({structs}).item, greatest({structs}).item)",
        last=f"greatest({structs})",
        support="shared",
    )
    levels = [frequent_items.select(*alias_columns(items="array(item)"), "support")]
    levels.append(materialize(count_pairs(baskets, min_support).select(*pair_cols)))
    for size in range(3, max_size + 1):
        candidates = materialize(
            _generate_candidates(levels[-1], size).withColumn(
                "id", F.monotonically_increasing_id()
            )
        )
        if candidates.isEmpty():
            break
        supports = _count_candidates(baskets, candidates.select("id", "items"), size)
        levels.append(
            materialize(
                candidates.join(
                    supports.filter(f"support >= {min_support}"), "id"
                ).drop("id")
            )
        )
    return union_by_name(levels).select(
        *alias_columns(items="sort_array(items)"), "support"
    )


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of length `size` whose subsets are all frequent (Apriori join and prune).

    Items are ordered by ascending support, and `last` holds the final item's (support, item) sort key.
    """
    prefixed = itemsets.select(
        *alias_columns(stem=f"slice(items, 1, {size - 2})"), "last"
    )
    joined = tiled_join(
        prefixed.withColumnRenamed("last", "rarer"), prefixed, ["stem"]
    ).filter("rarer < last")
    subsets = {
        f"without_{i}": f"array_remove(items, items[{i}])" for i in range(size - 2)
    }
    candidates = joined.select(
        *alias_columns(items="concat(stem, array(rarer.item, last.item))"), "last"
    )
    subset_filters = [
        LookupTable(itemsets.select(F.col("items").alias(name)), [name], "left_semi")
        for name in subsets
    ]
    return join_lookup_tables(
        candidates.select("*", *alias_columns(**subsets)), subset_filters
    ).drop(*subsets)


def _count_candidates(baskets: Baskets, candidates: DataFrame, size: int) -> DataFrame:
    """Return each candidate's `id` and `support`.

    Only items that occur in a candidate are shuffled, and only baskets with at least `size` of them are scanned.
    """
    candidate_items = materialize(
        candidates.select(*alias_columns(item="explode(items)")).distinct()
    )
    grouped = lookup(baskets.postings, candidate_items, ["item"], "left_semi").groupBy(
        "basket"
    )
    basket_items = grouped.agg(*alias_columns(items="collect_list(item)")).drop(
        "basket"
    )
    eligible_baskets = materialize(basket_items.filter(f"size(items) >= {size}"))
    num_blocks = math.ceil(measure_table_sizes(candidates)[0] / BLOCK_BYTES)
    return union_by_name(
        materialize(
            _count_block(
                eligible_baskets,
                candidates.filter(
                    f"pmod(xxhash64(id), {num_blocks}) = {block}"
                ).toArrow(),
                size,
            )
        )
        for block in range(num_blocks)
    )


def _count_block(baskets: DataFrame, itemsets: pa.Table, size: int) -> DataFrame:
    encoded_items = itemsets["items"].combine_chunks().flatten().dictionary_encode()
    block = (
        itemsets["id"].to_numpy(),
        encoded_items.indices.to_numpy().reshape(-1, size),
        encoded_items.dictionary,
    )
    broadcast_block = baskets.sparkSession.sparkContext.broadcast(block)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, itemset_indices, items = broadcast_block.value
        support = np.zeros(len(ids), np.int64)
        for batch in batches:
            # Items that occur only in other blocks map to an extra bitmap row that no itemset references.
            item_idx = (
                pc.index_in(batch["items"].flatten(), items)
                .fill_null(len(items))
                .to_numpy()
            )
            basket_idx = (
                pc.list_parent_indices(batch["items"]).to_numpy().astype(np.uint64)
            )
            bitmaps = np.zeros((len(items) + 1, len(batch) // 64 + 1), np.uint64)
            np.bitwise_or.at(
                bitmaps, (item_idx, basket_idx // 64), np.uint64(1) << basket_idx % 64
            )
            # Process a few itemsets at a time so the gathered bitmaps stay in the CPU cache.
            for start in range(0, len(ids), 128):
                intersections = np.bitwise_and.reduce(
                    bitmaps[itemset_indices[start : start + 128].T]
                )
                support[start : start + 128] += np.bitwise_count(intersections).sum(
                    axis=1, dtype=np.int64
                )
        yield pa.record_batch({"id": ids[support > 0], "support": support[support > 0]})

    partial_counts = baskets.mapInArrow(count_partition, "id bigint, support bigint")
    return partial_counts.groupBy("id").agg(*alias_columns(support="sum(support)"))


def association_rules(
    baskets: Baskets, min_support: int, max_size: int, min_confidence: Fraction
) -> DataFrame:
    """Generate rules from each frequent itemset, with one item as the `consequent` and the rest as the `antecedent`."""
    itemsets = materialize(find_frequent_itemsets(baskets, min_support, max_size))
    rules = (
        itemsets.filter("size(items) > 1")
        .select(
            "items", *alias_columns(rule_baskets="support", consequent="explode(items)")
        )
        .withColumn("antecedent", F.expr("array_remove(items, consequent)"))
    )
    antecedents = itemsets.filter(f"size(items) < {max_size}").toDF(
        "antecedent", "given_baskets"
    )
    consequents = itemsets.filter("size(items) = 1").select(
        *alias_columns(consequent="items[0]", own_baskets="support")
    )
    joined = join_lookup_tables(
        rules,
        [
            LookupTable(antecedents, ["antecedent"]),
            LookupTable(consequents, ["consequent"]),
        ],
    )
    return joined.filter(
        meets_min_share("rule_baskets", "given_baskets", min_confidence)
    ).select(
        "antecedent",
        "consequent",
        "rule_baskets",
        *alias_columns(
            confidence=ratio("rule_baskets", "given_baskets"),
            lift=ratio(
                f"double(rule_baskets) * {baskets.count}",
                "double(given_baskets) * own_baskets",
            ),
        ),
    )
