"""Build the fact table: one row per dated line, with foreign keys to date, product, customer and country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import date_key
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import match_key, fill_unknown
from tallyhouse.layers.dimensions import (
    DATE_TABLE,
    PRODUCT_DIM,
    TEXT_DIMENSIONS,
    UNKNOWN_KEY,
    Dimensions,
    TextDimension,
)
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.joins import (
    LookupTable,
    fits_packed_broadcast,
    join_lookup_tables,
)
from tallyhouse.schemas import FACT_SCHEMA
from tallyhouse.session import run_in_parallel


def load_join_key(dimension: TextDimension) -> Column:
    """Return the normalized join key used to load lines. Nulls map to the unknown member."""
    return fill_unknown(F.upper(dimension.line_column))


def validation_join_key(dimension: TextDimension) -> Column:
    """Return the normalized join key used to validate lines before a load.

    Guest customers and missing countries are expected and map to the unknown member, as in the load. A missing
    stock code stays null so that it is reported as unresolved.
    """
    return (
        F.upper(dimension.line_column)
        if dimension is PRODUCT_DIM
        else load_join_key(dimension)
    )


def can_broadcast_dimensions(dimensions: Dimensions) -> bool:
    """Return whether the dimensions are small enough to broadcast, so key lookups do not shuffle the lines."""
    return fits_packed_broadcast(
        *(dim.listings(dimensions[dim.table]) for dim in TEXT_DIMENSIONS)
    )


def _join_dimension_keys(
    lines: DataFrame,
    dimensions: Dimensions,
    join_keys: dict[TextDimension, Column],
    unique_members: bool = False,
) -> DataFrame:
    keyed = lines.withColumns(
        {f"_{dim.name}": join_key for dim, join_key in join_keys.items()}
    )
    get_keys = TextDimension.listings if unique_members else TextDimension.keys_by_value
    tables = [
        LookupTable(
            get_keys(dim, dimensions[dim.table]).toDF(f"_{dim.name}", dim.key),
            [f"_{dim.name}"],
        )
        for dim in join_keys
    ]
    joined = join_lookup_tables(keyed, tables, bulky=True).drop(
        *(f"_{dim.name}" for dim in join_keys)
    )
    return joined.withColumn("date_key", date_key("invoice_date"))


def lookup_keys(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add dimension keys to every standardized line, leaving unresolved keys null."""
    return _join_dimension_keys(
        lines, dimensions, {dim: validation_join_key(dim) for dim in TEXT_DIMENSIONS}
    )


def resolve_keys(
    lines: DataFrame, dimensions: Dimensions, *, unique_members: bool = False
) -> DataFrame:
    """Add all four dimension keys and drop lines with any unresolved key.

    Undated lines are dropped because the date dimension has no unknown member. Duplicate members resolve to their
    lowest key; set `unique_members` to skip this deduplication when the dimensions are known to be unique.
    """
    keyed = _join_dimension_keys(
        lines,
        dimensions,
        {dim: load_join_key(dim) for dim in TEXT_DIMENSIONS},
        unique_members,
    )
    # Safe to broadcast: the date dimension has at most one row per calendar day.
    date_keys = F.broadcast(dimensions[DATE_TABLE].select("date_key"))
    return keyed.dropna(subset=[dim.key for dim in TEXT_DIMENSIONS]).join(
        date_keys, "date_key", "left_semi"
    )


def build_fact_sales(
    analytics: DataFrame, dimensions: Dimensions, *, unique_members: bool = False
) -> DataFrame:
    """Build fact rows from stored or materialized analytics lines, regardless of status. See `resolve_keys`."""
    lineage_cols = alias_columns(
        sales_key="analytics_id",
        source_analytics_id="analytics_id",
        invoice_datetime="invoice_date",
        created_at="current_timestamp()",
    )
    keyed = resolve_keys(
        analytics.drop("created_at"), dimensions, unique_members=unique_members
    )
    return conform_to_schema(keyed.select("*", *lineage_cols), FACT_SCHEMA)


def with_dimension_values(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join facts to their dimension values, trimmed and upper-cased. Missing values become `UNKNOWN`."""
    joined = join_lookup_tables(
        fact,
        [LookupTable(dimensions[dim.table], [dim.key]) for dim in TEXT_DIMENSIONS],
        bulky=True,
    )
    return joined.withColumns(
        {
            dim.member_column: fill_unknown(match_key(dim.member_column))
            for dim in TEXT_DIMENSIONS
        }
    )


def repair_fact_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace null and orphan keys with the unknown member's key, counting them per row in `keys_repaired`."""
    tables = [
        LookupTable(
            dimensions[dim.table]
            .select(dim.key, F.col(dim.key).alias(f"_{dim.name}"))
            .distinct(),
            [dim.key],
        )
        for dim in TEXT_DIMENSIONS
    ]
    repaired_keys = {
        dim.key: F.coalesce(f"_{dim.name}", F.lit(UNKNOWN_KEY))
        for dim in TEXT_DIMENSIONS
    }
    repair_count = F.expr(
        " + ".join(f"int(_{dim.name} IS NULL)" for dim in TEXT_DIMENSIONS)
    )
    repaired = join_lookup_tables(fact, tables).withColumns(
        {**repaired_keys, "keys_repaired": repair_count}
    )
    return repaired.select(*fact.columns, "keys_repaired")


def merge_duplicate_members(
    fact: DataFrame, dimensions: Dimensions
) -> tuple[DataFrame, Dimensions]:
    """Deduplicate dimension members and remap facts to each member's lowest key, so reports do not split its sales.

    `keys_merged` counts the remapped keys per fact row. Null and orphan keys are left to `repair_fact_keys`.
    """
    results = run_in_parallel(
        fact.sparkSession,
        lambda dim: dim.surplus_keys(dimensions[dim.table]),
        TEXT_DIMENSIONS,
    )
    duplicate_keys = dict(zip(TEXT_DIMENSIONS, results, strict=True))
    tables = [
        LookupTable(keys.toDF(dim.key, f"_{dim.name}"), [dim.key])
        for dim, keys in duplicate_keys.items()
    ]
    canonical_keys = {
        dim.key: F.coalesce(f"_{dim.name}", dim.key) for dim in TEXT_DIMENSIONS
    }
    merge_count = F.expr(
        " + ".join(f"int(_{dim.name} IS NOT NULL)" for dim in TEXT_DIMENSIONS)
    )
    merged = join_lookup_tables(fact, tables).withColumns(
        {**canonical_keys, "keys_merged": merge_count}
    )
    deduped_dims = {
        dim.table: dimensions[dim.table].join(keys, dim.key, "left_anti")
        for dim, keys in duplicate_keys.items()
    }
    return merged.select(*fact.columns, "keys_merged"), {**dimensions, **deduped_dims}
