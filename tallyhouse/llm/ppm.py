"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), pretrained on a corpus.

Each byte is predicted from the longest preceding context in which it was observed. Every longer context that was
observed without that byte incurs an escape, whose count is the number of distinct bytes seen in that context
(method C of Moffat, 1990). After an escape, the bytes that the longer context would have predicted are excluded.

The context trie is stored as a table with one row per node and observed byte. Both are packed into one integer
key: the predicted byte is the least significant, followed by the context from most to least recent. Dropping the
most significant byte gives the parent. Every text is padded at both ends with the boundary byte 0xFF, which never
occurs in UTF-8.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import sliding_window_integers, segment_sums
from tallyhouse.llm.language_models import KeyExtractor, LanguageModel, count_keys
from tallyhouse.llm.texts import Texts
from tallyhouse.scratch import materialize

ALPHABET_SIZE = 256
BOUNDARY_BYTE = b"\xff"
MAX_ORDER = 6


def _make_context_extractor(order: int, lower_case: bool) -> KeyExtractor:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")

    def extract_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        normalized = texts.lower() if lower_case else texts
        windows = (
            sliding_window_integers(
                BOUNDARY_BYTE * order + text + BOUNDARY_BYTE, ">u8"
            )[: len(text) + 1]
            for text in normalized
        )
        keys = np.concatenate([np.empty(0, np.uint64), *windows], dtype=np.uint64)
        keys >>= 8 * (7 - order)
        return keys.view(np.int64), texts.offsets + np.arange(len(texts.offsets))

    return extract_keys


def count_contexts(
    docs: DataFrame, order: int = 4, lower_case: bool = False
) -> DataFrame:
    """Return the trie leaves: the corpus-wide `count` of each byte together with its `order` preceding bytes."""
    return count_keys(docs, _make_context_extractor(order, lower_case))


def _truncate_key_sql(depth: int) -> str:
    """Return SQL that truncates a key to `depth` context bytes. Depth -1 also drops the predicted byte."""
    return f"key & {ALPHABET_SIZE ** (depth + 1) - 1}"


def _compute_log_probabilities(
    leaves: DataFrame, query_keys: DataFrame, order: int
) -> DataFrame:
    """Compute the base-10 log probability of each query key, traversing the trie level by level from the root.

    At each level, a byte's probability is `weight / total`. A byte observed at the node is weighted by its count.
    Unobserved bytes split the escape weight in proportion to their parent weights, renormalized to exclude the
    bytes observed at this node.
    """
    query_rows = query_keys.select("key", *alias_columns(count="0L", wanted="true"))
    edges = leaves.withColumn("wanted", F.lit(False)).unionByName(query_rows)
    ancestors_sql = ", ".join(
        f"struct({depth} AS depth, {_truncate_key_sql(depth)} AS key)"
        for depth in range(order + 1)
    )
    trie = materialize(
        edges.select(F.expr(f"inline(array({ancestors_sql}))"), "count", "wanted")
        .groupBy("depth", "key")
        .agg(*alias_columns(count="sum(count)", wanted="max(wanted)"))
    )
    # Skew is bounded: each node has at most ALPHABET_SIZE rows, and each row has at most that many children.
    node_window = Window.partitionBy(F.shiftright("key", 8))
    is_observed = F.col("count") > 0
    escape_count = F.greatest(F.count_if(is_observed).over(node_window), F.lit(1))
    remaining_weight = F.col("parent_total") - F.sum(
        F.when(is_observed, F.col("parent_weight")).otherwise(0)
    ).over(node_window)
    weight_columns = alias_columns(
        weight=F.when(is_observed, F.col("count")).otherwise(
            escape_count * F.col("parent_weight") / remaining_weight
        ),
        total=(F.sum("count").over(node_window) + escape_count).cast("double"),
    )

    root = trie.filter("depth = 0").withColumns(
        {"parent_weight": F.lit(1.0), "parent_total": F.lit(float(ALPHABET_SIZE))}
    )
    level = root.select("key", "wanted", *weight_columns)
    for depth in range(1, order + 1):
        parents = level.select(
            *alias_columns(parent="key", parent_weight="weight", parent_total="total")
        )
        children = trie.filter(F.col("depth") == depth).withColumn(
            "parent", F.expr(_truncate_key_sql(depth - 1))
        )
        level = children.join(parents, "parent").select(
            "key", "wanted", *weight_columns
        )
    return level.filter("wanted").select(
        "key", *alias_columns(value="log10(weight / total)")
    )


def build_ppm_model(
    leaves: DataFrame, order: int = 4, lower_case: bool = False
) -> LanguageModel:
    """Build a PPM model from the output of `count_contexts`, which must use the same `order` and `lower_case`.

    For each text, the model outputs `score` (the base-10 log probability of its bytes and end boundary), `code_bits`
    (the equivalent code length) and `bits_per_byte` (which is comparable across texts of different lengths).
    """

    def aggregate_scores(log_probabilities: np.ndarray, offsets: np.ndarray) -> dict:
        score = segment_sums(log_probabilities, offsets)
        bits = -score * np.log2(10)
        return {
            "score": score,
            "code_bits": bits,
            "bits_per_byte": bits / np.diff(offsets),
        }

    return LanguageModel(
        _make_context_extractor(order, lower_case),
        lambda query_keys: _compute_log_probabilities(leaves, query_keys, order),
        aggregate_scores,
        "score double, code_bits double, bits_per_byte double",
    )
