"""Tests that compare the basket, graph and similarity operators with brute-force implementations."""

import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from tallyhouse.operators import cooccurrence
from tallyhouse.operators.cooccurrence import Baskets, count_pairs
from tallyhouse.operators.graph import symmetrize_edges, connected_components, page_rank
from tallyhouse.operators.itemsets import association_rules
from tallyhouse.operators.similarity import generate_candidate_pairs, find_similar_pairs
from tests.support.compare import assert_same_rows, select, to_tuples
from tests.support.inputs import frame


def generate_baskets() -> list[list[str]]:
    """Generate many small baskets that share a hot item, a few bundles, and six that cover most of the catalogue."""
    rng = random.Random(5)
    items = [f"i{i:02}" for i in range(22)]
    small_baskets = [
        ["hot", *rng.choices(items, range(22, 0, -1), k=rng.randint(0, 5))]
        for _ in range(90)
    ]
    bundles = [[*items[15:19], rng.choice(items)] for _ in range(7)]
    return (
        small_baskets
        + bundles
        + [rng.sample(items, rng.randint(10, 22)) for _ in range(6)]
    )


def to_baskets(spark, baskets: list[list[str]]) -> Baskets:
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return Baskets.of(
        frame(spark, [*rows, (None, "hot"), ("0", None)], "sale string, code string"),
        "sale",
        "code",
    )


def count_frequent_itemsets(baskets, max_size: int, min_support: int = 1) -> Counter:
    """Return support counts for frequent itemsets, extended one item at a time by intersecting basket ID sets."""
    basket_ids_by_item = {}
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            basket_ids_by_item.setdefault(item, set()).add(basket_id)
    support, level = Counter(), {(): set(range(len(baskets)))}
    for _ in range(max_size):
        extensions = (
            (itemset, item)
            for itemset in level
            for item in basket_ids_by_item
            if (item,) > itemset[-1:]
        )
        candidates = [
            ((*itemset, item), level[itemset] & basket_ids_by_item[item])
            for itemset, item in extensions
        ]
        level = {itemset: ids for itemset, ids in candidates if len(ids) >= min_support}
        support.update({itemset: len(ids) for itemset, ids in level.items()})
    return support


def brute_force_rules(
    baskets, min_support: int, min_confidence: Fraction
) -> list[tuple]:
    support = count_frequent_itemsets(baskets, 4, min_support)
    rules = []
    for itemset, count in support.items():
        for consequent in itemset if len(itemset) > 1 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = Fraction(count, support[antecedent])
            if confidence >= min_confidence:
                lift = confidence * len(baskets) / support[consequent,]
                rules.append(
                    (
                        list(antecedent),
                        consequent,
                        count,
                        float(confidence),
                        float(lift),
                    )
                )
    return rules


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0), (4, 0), (8, Fraction(1, 4))]
)
def test_pair_counts(any_size, min_shared, min_jaccard):
    baskets = generate_baskets()
    support = count_frequent_itemsets(baskets, 2)
    expected = [
        (*pair, count)
        for pair, count in support.items()
        if len(pair) == 2
        and count
        >= max(
            min_shared, min_jaccard * (support[pair[:1]] + support[pair[1:]] - count)
        )
    ]
    pairs_df = count_pairs(
        to_baskets(any_size, baskets), min_shared, Fraction(min_jaccard)
    )
    assert expected
    assert_same_rows(
        pairs_df.selectExpr(
            "least(item_a, item_b)", "greatest(item_a, item_b)", "shared"
        ),
        expected,
    )


def test_full_catalogue_basket_does_not_cause_pair_explosion(spark):
    giant_basket_df = spark.range(200_000).selectExpr(
        "'giant' AS sale", "string(id) AS code"
    )
    small_baskets_df = frame(
        spark,
        [(f"s{i}", code) for i in range(9) for code in "12"],
        "sale string, code string",
    )
    pairs_df = count_pairs(
        Baskets.of(giant_basket_df.union(small_baskets_df), "sale", "code"),
        min_shared=10,
    )
    assert_same_rows(pairs_df, [("2", "1", 10, 10, 10)])


def test_association_rules(large):
    baskets = generate_baskets()
    expected = brute_force_rules(baskets, 6, Fraction(3, 5))
    assert {len(rule[0]) for rule in expected} == {1, 2, 3}
    assert_same_rows(
        association_rules(to_baskets(large, baskets), 6, 4, Fraction(3, 5)), expected
    )


def test_connected_components_with_long_chain_and_hub(any_size):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, spoke) for spoke in range(100, 160)),
        (300, 301),
    ]
    components = [range(100), [*range(100, 160), 200], [300, 301], [400]]
    nodes_df = frame(
        any_size,
        [(node,) for component in components for node in component],
        "node bigint",
    )
    actual_df = connected_components(
        nodes_df,
        symmetrize_edges(frame(any_size, edges, "a bigint, b bigint"), "a", "b"),
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_page_rank_with_hub(any_size):
    edges = [(0, spoke, spoke) for spoke in range(1, 60)] + [
        (1, 2, 30),
        (2, 3, 1),
        (70, 71, 5),
    ]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    degrees = Counter(a for a, _, _ in directed_edges)
    out_weights = Counter()
    for a, _, weight in directed_edges:
        out_weights[a] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        previous_scores, scores = scores, dict.fromkeys(
            out_weights, 0.15 / len(out_weights)
        )
        for a, b, weight in directed_edges:
            scores[b] += 0.85 * previous_scores[a] * weight / out_weights[a]
    graph = symmetrize_edges(
        frame(any_size, edges, "a bigint, b bigint, weight bigint"), "a", "b", "weight"
    )
    assert_same_rows(
        page_rank(graph, iterations=7),
        [(node, degrees[node], scores[node]) for node in scores],
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets(any_size, threshold):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(24)]
    originals = [rng.sample(words, size) for size in (1, 2, 4, 5, 8, 9, 10, 16, 22)]
    variants = [
        [word for word in text if rng.random() > 0.12]
        for text in originals
        for _ in range(8)
    ]
    texts = [[], *variants, *[originals[3] * 2] * 35]
    expected = [
        (a, b, len(set(x) & set(y)) / len(set(x) | set(y)))
        for (a, x), (b, y) in combinations(enumerate(texts), 2)
        if x and len(set(x) & set(y)) >= threshold * len(set(x) | set(y))
    ]
    records_df = frame(any_size, enumerate(texts), "id bigint, tokens array<string>")
    assert_same_rows(find_similar_pairs(records_df, threshold), expected)


def generate_similar_sets(sizes: range) -> list[frozenset]:
    """Generate a group of near-duplicate token sets for each size, all drawn from one small vocabulary."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    token_sets = []
    for size in sizes:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(25):
            sampled_tokens = rng.sample(base_tokens, max(1, size - rng.randrange(5)))
            token_sets.append(
                frozenset(sampled_tokens + rng.sample(vocabulary, rng.randrange(3)))
            )
    return list(dict.fromkeys(token_sets))


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_similar_sets_across_algorithm_size_cutoff(spark, threshold):
    token_sets = generate_similar_sets(range(1, 28))
    records_df = frame(
        spark, enumerate(map(sorted, token_sets)), "id bigint, tokens array<string>"
    )
    pairs = [
        (i, j, Fraction(len(a & b), len(a | b)))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
    ]
    expected = [
        (i, j, float(similarity))
        for i, j, similarity in pairs
        if similarity >= threshold
    ]
    assert_same_rows(find_similar_pairs(records_df, threshold), expected)


def test_candidate_pairs_for_small_sets_have_no_false_positives(spark):
    sets_df = frame(
        spark,
        enumerate(map(sorted, generate_similar_sets(range(8, 17)))),
        "set_id bigint, tokens array<string>",
    )
    candidate_pairs = to_tuples(generate_candidate_pairs(sets_df, Fraction(4, 5)))
    assert candidate_pairs and all(
        5 * len({*a} & {*b}) >= 4 * len({*a, *b}) for a, b in candidate_pairs
    )


def make_packed_shard_input(baskets: list[list[int]], needed: int) -> pa.Table:
    """Build the packed input table for one shard from baskets of sorted item IDs."""
    owners = [
        [{"id": item, "needed": needed, "part": 0} for item in basket]
        for basket in baskets
    ]
    tiles = pa.record_batch({"owners": owners, "partners": baskets})
    return pa.Table.from_batches(cooccurrence._pack_partners(iter([tiles]))).sort_by(
        "id"
    )


def test_counting_memory_does_not_grow_with_shard_size():
    shard = make_packed_shard_input([list(range(1, 501))] * 100, needed=100).to_batches(
        10_000
    )
    tracemalloc.start()
    try:
        pair_count = sum(map(len, cooccurrence._count_shard(iter(shard))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pair_count == 500 * 499 // 2 and peak_bytes < 100 * cooccurrence.CHUNK_BYTES


def test_packing_memory_does_not_grow_with_batch_size():
    basket = list(range(1, 41))
    tile = pa.record_batch(
        {
            "owners": [[{"id": item, "needed": 1, "part": 0} for item in basket]],
            "partners": [basket],
        }
    )
    [packed_tile], tiles = cooccurrence._pack_partners(iter([tile])), tile.take(
        [0] * 10_000
    )
    tracemalloc.start()
    try:
        row_count = 0
        for batch in cooccurrence._pack_partners(iter([tiles])):
            assert batch.equals(
                packed_tile.take(
                    [(row_count + i) % len(packed_tile) for i in range(len(batch))]
                )
            )
            row_count += len(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == 39 * 10_000 and peak_bytes < 20 * cooccurrence.CHUNK_BYTES


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_counts_accumulate_across_batches_with_varying_id_gaps(batch_rows):
    rng = random.Random(3)
    ids = [1, 2, 127, 128, 129, 256, 16_384, 16_512, 2**21, 2**21 + 1, 2**35]
    baskets = [sorted(rng.sample(ids, rng.randint(1, 7))) for _ in range(60)]
    pair_counts = Counter(
        pair[::-1] for basket in baskets for pair in combinations(basket, 2)
    )
    result_batches = cooccurrence._count_shard(
        iter(make_packed_shard_input(baskets, needed=8).to_batches(batch_rows))
    )
    assert_same_rows(
        pa.Table.from_batches(result_batches),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 8],
    )
