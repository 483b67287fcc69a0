"""Classify free-text stock adjustment notes by cause using fuzzy keyword matching."""

from collections.abc import Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.reports.adjustments import negative_non_cancelled

# Keywords per cause, in priority order. If a note matches several causes equally well, the first takes precedence.
CAUSE_KEYWORDS = {
    "damage": """
        damage broken breakage crush crack chip chipped smash dent torn scratch stain faded mould mouldy moth
        rusty leak wet damp flood tipped dropped faulty
    """,
    "loss": "lost loss missing located stolen theft shrinkage vanished",
    "disposal": "thrown scrap scrapped destroy dispose discard expired unsaleable",
    "supplier": "supplier recall delivery short undelivered",
    "own use": "showroom display sample given gift donate charity",
    "booking error": """
        booked twice duplicate wrong wrongly incorrect incorrectly error mistake label mislabel barcode mix
    """,
    "recount": "recount count check stocktake audit inventory found adjust adjustment",
}
NO_NOTE = "no note"
UNRECOGNISED_CAUSE = "other"

# Suffixes appended to each keyword to generate its inflected forms.
_SUFFIXES = ("", "s", "es", "d", "ed", "ing")

# Shorter forms must match exactly, because too many unrelated words are within one edit of them.
_MIN_FUZZY_MATCH_LENGTH = 7


def _build_keyword_variants(
    spark: SparkSession, cause_keywords: Mapping[str, str]
) -> DataFrame:
    """Build a lookup of all inflected keyword forms, plus single-character deletions of the longer forms."""
    variants = []
    for priority, (cause, keywords) in enumerate(cause_keywords.items()):
        for keyword, suffix in product(keywords.upper().split(), _SUFFIXES):
            form = keyword + suffix.upper()
            metadata = {
                "form": form,
                "priority": priority,
                "cause": cause,
                "cause_word": keyword,
            }
            deletion_indices = (
                range(len(form) + 1)
                if len(form) >= _MIN_FUZZY_MATCH_LENGTH
                else [len(form)]
            )
            variants += [
                {"spelling": form[:i] + form[i + 1 :], **metadata}
                for i in deletion_indices
            ]
    return spark.createDataFrame(pa.Table.from_pylist(variants))


def adjustment_note_groups(
    cleaned_df: DataFrame, cause_keywords: Mapping[str, str] = CAUSE_KEYWORDS
) -> DataFrame:
    """Return each distinct uppercased note with its `cause`, matched `cause_word`, line count and lost units.

    Uses symmetric delete matching: words one substitution, insertion, deletion or transposition apart become equal
    after deleting at most one character from each, so fuzzy matching is an equi-join. Exact matches take precedence.
    """
    notes_df = (
        negative_non_cancelled(cleaned_df)
        .groupBy(*alias_columns(note="upper(product_description)"))
        .agg(*alias_columns(line_count="count(*)", lost_units="-sum(quantity)"))
    )
    # Longer words are more than one edit away from every keyword form, so they cannot match.
    max_word_length = (
        max(
            len(keyword + suffix)
            for keyword, suffix in product(
                " ".join(cause_keywords.values()).split(), _SUFFIXES
            )
        )
        + 1
    )
    note_variants_df = (
        notes_df.withColumn(
            "word", F.explode_outer(F.array_distinct(F.split("note", r"\P{L}+")))
        )
        .withColumn(
            "gap",
            F.expr(
                f"explode_outer(if(length(word) <= {max_word_length}, sequence(0, length(word)), NULL))"
            ),
        )
        .withColumn(
            "spelling", F.expr("concat(left(word, gap), substring(word, gap + 2))")
        )
    )
    # Safe to broadcast: the lookup's size depends only on the keywords, not on the input data.
    matches_df = note_variants_df.join(
        F.broadcast(_build_keyword_variants(cleaned_df.sparkSession, cause_keywords)),
        "spelling",
        "left",
    )
    best_match_expr = f"""
        min(struct(word != form, priority, cause, cause_word))
        FILTER (WHERE word = form OR length(form) >= {_MIN_FUZZY_MATCH_LENGTH})
    """
    best_matches_df = matches_df.groupBy(*notes_df.columns).agg(
        *alias_columns(best=best_match_expr)
    )
    cause_expr = (
        f"coalesce(best.cause, nvl2(note, '{UNRECOGNISED_CAUSE}', '{NO_NOTE}'))"
    )
    return best_matches_df.select(
        *alias_columns(cause=cause_expr),
        "note",
        "best.cause_word",
        "line_count",
        "lost_units",
    )
