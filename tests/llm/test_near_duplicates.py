"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.sketches import SimilarityConfig
from tests.llm.support import frame, lower, generate_text, replace_random_words, split
from tests.support.compare import assert_same_rows


def brute_force_near_duplicates(
    rows, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    def get_shingles(text):
        words = split(lower(text))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in shingle_sets if doc[0] is not None and doc[1]], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
            min_root, max_root = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    rows = [
        (5, make_text(0, 20)),
        (6, make_text(0, 17)),
        (7, make_text(0, 15)),
        (8, make_text(100, 19)),
        (9, make_text(100, 16)),
    ]
    groups = find_near_duplicate_groups(
        frame(spark, rows), SimilarityConfig(shingle_words=1, percent=85)
    )
    assert_same_rows(
        groups.select("doc_id", "component_id"),
        [(5, 5), (6, 5), (7, 5), (8, 8), (9, 9)],
    )


def test_edge_cases_match_brute_force(odd_docs, odd_rows):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs, SimilarityConfig(3, 85)),
        brute_force_near_duplicates(odd_rows, 3, 85),
    )


def test_finds_all_duplicates_in_groups_with_many_bands(large):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 120)
    variants = [
        replace_random_words(rng, original, rng.randint(0, 9)) for _ in range(150)
    ]
    templated = [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)
    ]
    texts = [
        *variants,
        *templated,
        *(
            replace_random_words(rng, text, 2)
            for text in [*variants[:40], *templated[:40]]
        ),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, 5, 80)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(
        find_near_duplicate_groups(frame(large, rows), band_shingles=8000), expected
    )


@pytest.mark.parametrize(
    ("replacements", "band_shingles"), [(3, 2000), (40, 2000), (3, 30_000)]
)
def test_finds_all_duplicates_with_shared_edits_and_different_lengths(
    spark, replacements, band_shingles
):
    rng = random.Random(replacements)
    texts = [split(generate_text(rng, 150))]
    for _ in range(250):
        words = list(rng.choice([texts[0], rng.choice(texts)]))
        for i in rng.sample(range(len(words)), rng.randint(1, 6)):
            words[i : i + rng.randint(0, 2)] = [
                f"x{rng.randrange(replacements)}"
            ] * rng.randint(0, 1)
        texts.append(words[rng.choice([0, 0, 0, 12]) :])
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(
        find_near_duplicate_groups(
            frame(spark, rows), SimilarityConfig(3, 85), band_shingles
        ),
        expected,
    )


def test_variants_just_below_threshold_are_not_compared_again(spark, monkeypatch):
    def record_candidates(members, band_shingles):
        candidate_ids.update(row.doc_id for row in members.collect())
        return original_remaining_tiles(members, band_shingles)

    original_remaining_tiles = near_duplicates._remaining_tiles
    candidate_ids = set()
    rng = random.Random(4)
    monkeypatch.setattr(near_duplicates, "_remaining_tiles", record_candidates)
    original = " ".join(f"w{i}" for i in range(200))
    rows = list(
        enumerate(
            replace_random_words(rng, original, rng.randint(0, 8)) for _ in range(400)
        )
    )
    expected = brute_force_near_duplicates(rows, 5, 80)
    assert_same_rows(
        find_near_duplicate_groups(frame(spark, rows), band_shingles=5000), expected
    )
    matched_ids = {
        member
        for doc_id, _, component, is_kept in expected
        if not is_kept
        for member in (doc_id, component)
    }
    assert len(rows) - len(matched_ids) > 100 and len(candidate_ids - matched_ids) < 10


def test_keeps_one_row_per_group_and_preserves_columns(odd_docs, odd_rows):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        row
        for row, (*_, is_kept) in zip(
            odd_rows, brute_force_near_duplicates(odd_rows, 5, 80), strict=True
        )
        if is_kept
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="miss too many"):
        SimilarityConfig(percent=30, sketch_size=8)


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicate_groups(no_docs).count() == 0
