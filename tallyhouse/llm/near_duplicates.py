"""Group near-duplicate documents using bottom-k MinHash sketches, without materializing candidate pairs.

1. Documents with identical shingle sets form an equivalence class, which is reduced to one representative.
2. An inverted index maps each retained hash to a posting list of the sketches that contain it. Near duplicates
   share enough hashes to co-occur in one of their shortest posting lists, so each sketch is assigned only to those
   (prefix filtering). This prunes boilerplate, whose posting lists are long. Posting lists with the same first
   sketch are merged into one candidate group.
3. Each group is split into bands of bounded size, and every band includes the group's pivot, its most typical
   member. `union_similar_sets` filters by the union-sketch estimate, verifies by exact Jaccard similarity and
   returns one edge per member.
4. In a multi-band group, a member that is not yet connected to the pivot may have a match in another band. Each
   member's set difference from the pivot rules this out for most of them and yields smaller candidate groups for
   the rest. Those groups are compared one band pair at a time, so no edge is missed.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    segment_sums,
)
from tallyhouse.llm.sketches import (
    SimilarityConfig,
    union_similar_sets,
    build_shingle_sets,
)
from tallyhouse.llm.texts import Texts, select_id_and_text, map_text_batches
from tallyhouse.operators.graph import symmetrize_edges, connected_components
from tallyhouse.operators.joins import lookup, prefilter_by_keys
from tallyhouse.scratch import materialize

BAND_SHINGLES = 400_000

# Minimum weight of a shingle set, in shingles. This bounds the number of sets per band.
_MIN_SET_WEIGHT = 250

_MEMBER_COLUMNS = ("leader", "bands", "digest", "weight", "doc_id", "settled")
_COMPARISON_SCHEMA = """
    leader bigint, bands bigint, digest binary, weight bigint, doc_id bigint, settled boolean,
    partner bigint, size bigint, extras array<bigint>
"""


def _hash_shingles(
    docs: DataFrame, shingle_words: int, retained: int | None
) -> DataFrame:
    """Return each row's `doc_id`, shingle set size and `digest`, and its `retained` smallest `hashes` (all if None)."""

    def hash_batch(texts: Texts, batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, shingle_sets)),
            "digest": [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ],
            "hashes": [shingles[:retained] for shingles in shingle_sets],
        }

    return map_text_batches(
        docs,
        hash_batch,
        "doc_id bigint, n_shingles bigint, digest binary, hashes array<bigint>",
    )


def _build_candidate_groups(
    representatives: DataFrame, similarity: SimilarityConfig, band_shingles: int
) -> DataFrame:
    """Return one row per representative and candidate group (`leader`), with its `weight` and `typical` score."""
    postings = representatives.select("class_id", F.explode("hashes").alias("value"))
    posting_lists = (
        postings.groupBy("value")
        .agg(*alias_columns(length="count(*)", leader="min(class_id)"))
        .filter("length > 1")
    )
    overlaps = (
        lookup(postings, materialize(posting_lists), ["value"], "inner")
        .groupBy("class_id")
        .agg(
            *alias_columns(
                lists="array_sort(collect_list(struct(length, value, leader)))",
                typical="sum(length)",
            )
        )
    )
    # A match appears in at least `min_overlap` of a sketch's posting lists, so the longest `min_overlap` - 1
    # can be skipped.
    min_overlap = f"least({similarity.least_overlap()}, ({similarity.percent} * n_shingles + 99) div 100)"
    prefix = (
        f"slice(lists.leader, 1, int(greatest(size(lists) - {min_overlap} + 1, 0)))"
    )
    weight = f"least(greatest(n_shingles, {_MIN_SET_WEIGHT}), {band_shingles})"
    return overlaps.join(representatives.drop("hashes"), "class_id").select(
        "doc_id",
        "digest",
        "typical",
        *alias_columns(weight=weight, leader=f"explode(array_distinct({prefix}))"),
    )


def _compare_candidates(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig, with_pivot: bool
) -> DataFrame:
    """Compare each group's members within each of their `tiles`, treating `settled` members as already connected.

    Returns each member with a connected `partner` (possibly itself), its updated `settled` flag and its shingle set
    `size`. If `with_pivot` is set, the pivot must be the only settled member, and members of multi-band groups also
    get `extras`: their shingles that are not in the pivot.
    """
    min_overlap = similarity.least_overlap()

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_offsets, rows = (
                lengths_to_offsets(batch["members"].value_lengths().to_numpy()),
                batch["members"].flatten(),
            )
            hashes = rows.field("hashes").flatten().to_numpy()
            offsets = lengths_to_offsets(
                rows.field("hashes").value_lengths().to_numpy()
            )
            was_settled, tile_ids = rows.field("settled").to_numpy(
                zero_copy_only=False
            ), owners(tile_offsets)
            # Settled members sort first in their tile and are initialized with the label of its first row.
            labels = np.where(was_settled, tile_offsets[tile_ids], np.arange(len(rows)))
            is_extra = np.zeros(len(hashes), bool)
            for (start, end), n_bands in zip(
                pairwise(tile_offsets), batch["bands"].to_pylist(), strict=True
            ):
                bounds = offsets[start : end + 1]
                tile_sets = hashes[bounds[0] : bounds[-1]], bounds - bounds[0]
                labels[start:end] = union_similar_sets(
                    *tile_sets, labels[start:end], similarity, min_overlap
                )
                if with_pivot and n_bands > 1:
                    pivot = hashes[bounds[0] : bounds[1]]
                    is_extra[bounds[0] : bounds[-1]] = (
                        pivot.take(pivot.searchsorted(tile_sets[0]), mode="clip")
                        != tile_sets[0]
                    )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(tile_ids) for name in ("leader", "bands")
                    },
                    **{
                        name: rows.field(name)
                        for name in ("digest", "weight", "doc_id")
                    },
                    "settled": was_settled[labels],
                    "partner": rows.field("doc_id").take(labels),
                    "size": np.diff(offsets),
                    "extras": to_list_array(
                        hashes[is_extra],
                        lengths_to_offsets(segment_sums(is_extra, offsets)),
                    ),
                }
            )

    candidate_docs = prefilter_by_keys(
        docs, materialize(members.select("doc_id").distinct())
    )
    shingle_sets = (
        _hash_shingles(candidate_docs, similarity.shingle_words, None)
        .select("digest", "hashes")
        .dropDuplicates(["digest"])
    )
    members_sql = "sort_array(collect_list(struct(settled, digest, weight, doc_id, hashes)), false)"
    # Repartition first: each set occurs only once per tile, so map-side aggregation would not shrink the shuffle.
    tiled = (
        members.join(shingle_sets, "digest")
        .withColumn("tile", F.explode("tiles"))
        .repartition("leader", "tile")
    )
    return (
        tiled.groupBy("leader", "tile", "bands")
        .agg(*alias_columns(members=members_sql))
        .mapInArrow(compare_batches, _COMPARISON_SCHEMA)
    )


def _build_prefix_index(comparisons: DataFrame, percent: int) -> DataFrame:
    """Return one row per member and posting list (`head`) that could hold a match, with the `largest` match size.

    A group's shingles are ordered by ascending frequency, with all of the pivot's shingles as one final posting
    list. Two members co-occur in the list of their first shared shingle, and their overlap is limited to each one's
    suffix from that position, which bounds the other's size (positional filtering; Xiao et al., 2008). Posting
    lists with the same first member are merged.
    """
    postings = comparisons.select(
        "leader", "digest", F.explode("extras").alias("value")
    )
    posting_lists = postings.groupBy("leader", "value").agg(
        *alias_columns(length="count(*)", head="min(xxhash64(digest))")
    )
    shared_lists = (
        lookup(
            postings,
            materialize(posting_lists.filter("length > 1")),
            ["leader", "value"],
            "inner",
        )
        .groupBy("leader", "digest")
        .agg(
            *alias_columns(
                heads="sort_array(collect_list(struct(length, value, head))).head"
            )
        )
    )
    members = comparisons.select(
        *_MEMBER_COLUMNS, "size", *alias_columns(in_pivot="size - size(extras)")
    ).distinct()
    heads = F.coalesce("heads", F.array().cast("array<bigint>"))
    return (
        members.join(shared_lists, ["leader", "digest"], "left")
        .withColumn("shareable", F.col("in_pivot") + F.size(heads))
        .select(
            *_MEMBER_COLUMNS,
            "size",
            "shareable",
            F.posexplode(F.array_append(heads, 0)).alias("place", "head"),
        )
        .filter(f"100 * (shareable - place) >= {percent} * size")
        .groupBy(*_MEMBER_COLUMNS, "size", "head")
        .agg(
            *alias_columns(
                largest=f"max(shareable - place) * {100 + percent} div {percent} - size"
            )
        )
    )


def _refine_candidate_groups(comparisons: DataFrame, percent: int) -> DataFrame:
    """Return smaller groups, each keyed by a new `leader`, that together cover every edge of an unsettled member."""
    prefix_index = materialize(_build_prefix_index(comparisons, percent))
    posting_lists = prefix_index.groupBy("leader", "head").agg(
        *alias_columns(
            length="count(*)",
            least="min(size)",
            most="max(largest)",
            least_unsettled="min(size) FILTER (WHERE NOT settled)",
            most_unsettled="max(largest) FILTER (WHERE NOT settled)",
        )
    )
    posting_lists = posting_lists.filter(
        "length > 1 AND most_unsettled >= least"
    ).withColumn("list", F.monotonically_increasing_id())
    size_filter = "largest >= if(settled, least_unsettled, least) AND size <= if(settled, most_unsettled, most)"
    candidates = materialize(
        lookup(
            prefix_index, materialize(posting_lists), ["leader", "head"], "inner"
        ).filter(size_filter)
    )
    # A set is replicated to each of its posting lists. If the lists per set outnumber the group's bands,
    # merging them into one list shuffles less data.
    group_stats = candidates.groupBy("leader").agg(
        *alias_columns(
            single="min(list)",
            is_scattered="count(*) > max(bands) * count(DISTINCT digest)",
        )
    )
    assignments = lookup(
        candidates, materialize(group_stats.filter("is_scattered")), ["leader"]
    )
    return (
        assignments.withColumn("leader", F.coalesce("single", "list"))
        .select(*_MEMBER_COLUMNS)
        .distinct()
    )


def _remaining_tiles(members: DataFrame, band_shingles: int) -> DataFrame:
    """Assign `tiles` (band pairs) so that each unsettled member is compared with every other member of its group."""
    band_counts = members.groupBy("leader").agg(
        *alias_columns(
            open_bands=f"ceil(sum(if(settled, 0, weight)) / {band_shingles})",
            settled_bands=f"ceil(sum(if(settled, weight, 0)) / {band_shingles})",
        )
    )
    banded = lookup(
        members, materialize(band_counts.filter("open_bands > 0")), ["leader"], "inner"
    ).select(
        *members.columns,
        *alias_columns(
            band="if(settled, open_bands + pmod(xxhash64(digest), settled_bands), pmod(xxhash64(digest), open_bands))",
            met="sequence(0, open_bands + if(settled, 0, settled_bands) - 1)",
        ),
    )
    tiles_sql = "transform(met, other -> shiftleft(least(band, other), 32) + greatest(band, other))"
    return banded.select(*members.columns, *alias_columns(tiles=tiles_sql))


def _find_duplicate_edges(
    docs: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    band_shingles: int,
) -> DataFrame:
    """Return (`doc_id`, `partner`) edges that give the same connected components as all near-duplicate pairs."""
    candidates = materialize(
        _build_candidate_groups(representatives, similarity, band_shingles)
    )
    groups = candidates.groupBy("leader").agg(
        *alias_columns(
            size="count(*)",
            bands=f"ceil(sum(weight) / {band_shingles})",
            pivot="max(struct(typical, digest)).digest",
        )
    )
    groups = materialize(groups.filter("size > 1").drop("size"))
    members = materialize(lookup(candidates, groups, ["leader"], "inner"))
    tile_columns = alias_columns(
        settled="digest = pivot",
        tiles="if(digest = pivot, sequence(0, bands - 1), array(band))",
    )
    banded = members.withColumn("band", F.expr("pmod(xxhash64(digest), bands)"))
    tiled = banded.select("*", *tile_columns).select(*_MEMBER_COLUMNS, "tiles")
    comparisons = materialize(
        _compare_candidates(tiled, docs, similarity, with_pivot=True)
    )
    multi_band = comparisons.filter("bands > 1")
    if not multi_band.filter("NOT settled").isEmpty():
        remaining = materialize(
            _remaining_tiles(
                materialize(_refine_candidate_groups(multi_band, similarity.percent)),
                band_shingles,
            )
        )
        comparisons = comparisons.unionByName(
            _compare_candidates(remaining, docs, similarity, with_pivot=False)
        )
    return comparisons.select("doc_id", "partner")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    band_shingles: int = BAND_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, distinct shingle count `n_shingles`, `component_id` and `kept` flag.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are identified by a 64-bit hash. Groups are
    the connected components of the near-duplicate graph. The smallest id in a component is its `component_id`, and
    that document is kept. The similarity threshold is inclusive. `band_shingles` bounds memory per task and does
    not affect the result.

    Texts are compared in full. A text that is null or has no words matches nothing. Rows that share an id are
    treated as one document with several texts. A row with a null id matches nothing, has a null component and is
    kept. There is one output row per input row, so empty input gives empty output. Other columns are ignored.
    """
    docs = select_id_and_text(docs)
    similarity = similarity or SimilarityConfig()
    sketches = materialize(
        _hash_shingles(docs, similarity.shingle_words, similarity.sketch_size)
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = valid_sketches.groupBy("digest").agg(
        *alias_columns(
            doc_id="min(doc_id)",
            n_shingles="any_value(n_shingles)",
            hashes="any_value(hashes)",
        )
    )
    representatives = materialize(
        representatives.withColumn("class_id", F.monotonically_increasing_id())
    )
    exact_matches = lookup(
        valid_sketches.select("digest", "doc_id"),
        representatives.select("digest", *alias_columns(partner="doc_id")),
        ["digest"],
    )
    edges = _find_duplicate_edges(
        docs, representatives, similarity, band_shingles
    ).unionByName(exact_matches.drop("digest"))
    edges = materialize(
        symmetrize_edges(edges.filter("doc_id != partner"), "doc_id", "partner")
    )
    components = connected_components(edges.select("node").distinct(), edges).select(
        *alias_columns(doc_id="node"), "component"
    )
    with_components = lookup(
        sketches.select("doc_id", "n_shingles"), materialize(components), ["doc_id"]
    )
    result_columns = alias_columns(
        component_id="coalesce(component, doc_id)",
        kept="coalesce(component = doc_id, true)",
    )
    return with_components.select("doc_id", "n_shingles", *result_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    status_counts = (
        find_near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    affected_ids = materialize(
        status_counts.filter("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    kept_rows = lookup(rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti")
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = lookup(
            prefilter_by_keys(rows, duplicate_ids),
            duplicate_ids,
            ["doc_id"],
            "left_semi",
        )
        deduplicated = duplicate_rows.groupBy("doc_id", "row.text").agg(
            *alias_columns(row="any_value(row)")
        )
        kept_rows = kept_rows.unionByName(deduplicated.select("doc_id", "row"))
    return kept_rows.select("row.*")
