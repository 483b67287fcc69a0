"""Exact Jaccard similarity self-join on sets of tokens.

Identical sets are deduplicated first and only expanded back to records in the final result. Two short sets are
similar only if they become equal when each drops a few tokens. They are joined on the remaining subset, so only
similar sets match, regardless of token frequency. A long set has too many such subsets, so its candidates come from
prefix filtering (Bayardo et al., 2007): two sets that are similar enough share one of their few rarest tokens.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import ratio, meets_min_share
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import (
    LookupTable,
    lookup,
    join_lookup_tables,
    tiled_join,
)
from tallyhouse.scratch import materialize

# A set is short if both its size and the number of its tokens that a similar set can lack are within these limits.
MAX_SHORT_SET_TOKENS = 20
MAX_DROPPED_TOKENS = 3


def find_similar_pairs(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of records (`id`, `tokens`) with `similarity` >= `threshold`, as `id_a` < `id_b`."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1")
    normalized = records.select(
        "id", *alias_columns(tokens="sort_array(array_distinct(tokens))")
    )
    records = materialize(normalized.filter("size(tokens) > 0"))
    token_sets = materialize(
        records.groupBy("tokens").agg(
            *alias_columns(set_id="min(id)", copies="count(*)")
        )
    )
    exact_matches = token_sets.filter("copies > 1").select(
        *alias_columns(tokens_a="tokens", tokens_b="tokens")
    )
    candidates = union_by_name(
        [
            exact_matches,
            generate_candidate_pairs(token_sets.select("set_id", "tokens"), threshold),
        ]
    )
    intersection_size = "size(array_intersect(tokens_a, tokens_b))"
    union_size = "size(array_union(tokens_a, tokens_b))"
    pairs = candidates.filter(
        meets_min_share(intersection_size, union_size, threshold)
    ).withColumn("similarity", ratio(intersection_size, union_size))
    for side in "ab":
        pairs = tiled_join(
            materialize(pairs),
            records.toDF(f"id_{side}", f"tokens_{side}"),
            [f"tokens_{side}"],
        )
    return pairs.filter("tokens_a != tokens_b OR id_a < id_b").select(
        *alias_columns(id_a="least(id_a, id_b)", id_b="greatest(id_a, id_b)"),
        "similarity",
    )


def generate_candidate_pairs(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `tokens_a` and `tokens_b` for each candidate pair of distinct sets (`set_id`, sorted `tokens`)."""
    min_long_size = min(
        MAX_SHORT_SET_TOKENS + 1, math.ceil((MAX_DROPPED_TOKENS + 1) / (1 - threshold))
    )
    pair_dfs = [
        _pairs_by_subset(
            token_sets.filter(f"size(tokens) < {min_long_size}"), threshold
        )
    ]
    if not token_sets.filter(f"size(tokens) >= {min_long_size}").isEmpty():
        pair_dfs.append(_pairs_by_prefix(token_sets, min_long_size, threshold))
    token_lookups = [
        LookupTable(token_sets.toDF(f"set_{side}", f"tokens_{side}"), [f"set_{side}"])
        for side in "ab"
    ]
    return join_lookup_tables(
        materialize(union_by_name(pair_dfs).distinct()), token_lookups
    ).select("tokens_a", "tokens_b")


def _generate_subsets(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate every subset that a set could share with a similar set, with the number of tokens `dropped`."""
    levels = [
        token_sets.select("set_id", *alias_columns(core="tokens", dropped="0", gap="0"))
    ]
    for num_dropped in range(1, MAX_DROPPED_TOKENS + 1):
        # Drop tokens from left to right to avoid generating duplicate subsets.
        levels.append(
            levels[-1]
            .filter(
                meets_min_share("size(core) - 1", "size(core) + dropped", threshold)
            )
            .select("*", F.posexplode("core").alias("position", "token"))
            .filter("position >= gap")
            .select(
                "set_id",
                *alias_columns(
                    core="array_remove(core, token)",
                    dropped=F.lit(num_dropped),
                    gap="position",
                ),
            )
        )
    return union_by_name(levels).drop("gap")


def _pairs_by_subset(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    # Two sets may drop a combined number of tokens up to this fraction of their shared subset's (`core`) size.
    # `spare` is how many tokens the other set may still drop.
    max_drop_ratio = (1 - threshold) / threshold
    spare_expr = f"int(size(core) * {max_drop_ratio.numerator} div {max_drop_ratio.denominator}) - dropped"
    subsets = materialize(
        _generate_subsets(token_sets, threshold).select(
            "set_id", "dropped", *alias_columns(spare=spare_expr, core="xxhash64(core)")
        )
    )
    larger_sets = subsets.filter("dropped > 0").select(
        "core",
        *alias_columns(
            set_a="set_id", dropped_b="explode(sequence(0, least(dropped, spare)))"
        ),
    )
    smaller_sets = subsets.filter("dropped <= spare").select(
        "core", *alias_columns(set_b="set_id", dropped_b="dropped")
    )
    matches = tiled_join(larger_sets, smaller_sets, ["core", "dropped_b"]).filter(
        "set_a != set_b"
    )
    return matches.select(
        *alias_columns(set_a="least(set_a, set_b)", set_b="greatest(set_a, set_b)")
    )


def _pairs_by_prefix(
    token_sets: DataFrame, min_long_size: int, threshold: Fraction
) -> DataFrame:
    token_sets = token_sets.filter(
        f"size(tokens) >= {math.ceil(min_long_size * threshold)}"
    )
    postings = token_sets.select(
        "set_id", *alias_columns(size="size(tokens)", token="explode(tokens)")
    )
    token_counts = materialize(
        postings.groupBy("token").agg(*alias_columns(uses="count(*)"))
    )
    frequency_window = Window.partitionBy("set_id").orderBy("uses", "token")
    prefixes = materialize(
        lookup(postings, token_counts, ["token"])
        .withColumn("position", F.row_number().over(frequency_window))
        .filter(meets_min_share("size - position + 1", "size", threshold))
        .select("token", "set_id", "size")
    )
    long_set_prefixes = prefixes.filter(f"size >= {min_long_size}").toDF(
        "token", "set_a", "size_a"
    )
    return (
        tiled_join(
            long_set_prefixes, prefixes.toDF("token", "set_b", "size_b"), ["token"]
        )
        .filter("size_b < size_a OR size_b = size_a AND set_b < set_a")
        .filter(meets_min_share("size_b", "size_a", threshold))
        .select("set_a", "set_b")
    )
