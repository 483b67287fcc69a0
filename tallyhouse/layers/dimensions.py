"""Build, extend and upsert the date, product, customer and country dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import date_key, day_name, month_name, weekend_flag
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import UNKNOWN, match_key, fill_unknown
from tallyhouse.operators.dedup import most_frequent_value
from tallyhouse.operators.frames import conform_to_schema, union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import get_next_id, number_rows
from tallyhouse.schemas import DIM_DATE_SCHEMA
from tallyhouse.scratch import materialize

DATE_TABLE = "dim_date"
UNKNOWN_KEY = 1

# Default descriptions for the unknown member and for products whose lines mostly have no description.
UNKNOWN_PRODUCT = "Unknown Product"
NO_DESCRIPTION = "Description Unavailable"

type Dimensions = dict[str, DataFrame]


@dataclass(frozen=True)
class TextDimension:
    """A dimension with one member per case-insensitive text value, stored as the spelling that sorts first.

    Key 1 is the unknown member, which represents both missing values and the literal "unknown".
    """

    name: str
    line_column: str
    member_column: str
    unknown_member: str
    has_description: bool = False

    @property
    def table(self) -> str:
        """The name of the stored table."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    def members(self, lines: DataFrame, weight: str = "1") -> DataFrame:
        """Return the distinct members in cleaned lines, plus the unknown member, without surrogate keys.

        Each product gets its most frequent description. `weight` is a SQL expression for the number of lines
        that a row represents.
        """
        value_col = self.line_column
        known_lines = lines.filter(f"upper({value_col}) != '{UNKNOWN}'")
        unknown_df = lines.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.unknown_member).alias(value_col)
        )
        if self.has_description:
            variants = known_lines.groupBy(value_col, "product_description").agg(
                *alias_columns(lines=f"sum({weight})")
            )
            known_df = most_frequent_value(
                variants, value_col, "product_description", "lines"
            )
            known_df = known_df.fillna({"product_description": NO_DESCRIPTION})
            unknown_df = unknown_df.withColumn(
                "product_description", F.lit(UNKNOWN_PRODUCT)
            )
        else:
            variants = known_lines.select(value_col).distinct()
            known_df = (
                variants.groupBy(F.upper(value_col))
                .agg(F.min(value_col).alias(value_col))
                .select(value_col)
            )
        return unknown_df.unionByName(known_df).withColumnRenamed(
            value_col, self.member_column
        )

    def build(self, lines: DataFrame, weight: str = "1") -> DataFrame:
        """Build the dimension with consecutive keys: the unknown member first, then by upper-case value."""
        normalized = F.upper(self.member_column)
        members = self.members(lines, weight)
        numbered = number_rows(
            members, self.key, [normalized != UNKNOWN, normalized], start=UNKNOWN_KEY
        )
        return numbered.select(self.key, *members.columns)

    def listings(self, dim_df: DataFrame) -> DataFrame:
        """Return the normalized `member_value` and key of each dimension row, dropping rows where either is null."""
        return dim_df.select(
            match_key(self.member_column).alias("member_value"), self.key
        ).dropna()

    def keys_by_value(self, dim_df: DataFrame) -> DataFrame:
        """Return the lowest key for each normalized `member_value` in a stored dimension."""
        return (
            self.listings(dim_df)
            .groupBy("member_value")
            .agg(F.min(self.key).alias(self.key))
        )

    def surplus_keys(self, dim_df: DataFrame) -> DataFrame:
        """Map the key of each duplicate dimension row to `kept_key`, the lowest key of the same member."""
        member_keys = self.listings(dim_df)
        members = member_keys.groupBy("member_value").agg(
            *alias_columns(kept_key=f"min({self.key})", listings="count(*)")
        )
        duplicates = lookup(
            member_keys, members.filter("listings > 1"), ["member_value"], "inner"
        )
        return materialize(
            duplicates.filter(f"{self.key} != kept_key").select(self.key, "kept_key")
        )

    def additions(self, dim_df: DataFrame, members: DataFrame) -> DataFrame:
        """Return the `members` missing from a stored dimension, with keys continuing from its maximum key."""
        normalized = F.upper(self.member_column)
        new_members = members.join(
            self.keys_by_value(dim_df), normalized == F.col("member_value"), "left_anti"
        )
        return number_rows(
            new_members, self.key, [normalized], get_next_id(dim_df, self.key)
        ).select(*dim_df.columns)


PRODUCT_DIM = TextDimension(
    "product", "stock_code", "stock_code", UNKNOWN, has_description=True
)
CUSTOMER_DIM = TextDimension("customer", "customer_id", "customer_id", UNKNOWN)
COUNTRY_DIM = TextDimension("country", "country", "country_name", "Unknown")
TEXT_DIMENSIONS = (PRODUCT_DIM, CUSTOMER_DIM, COUNTRY_DIM)


def build_dim_date(lines: DataFrame) -> DataFrame:
    """Build one row per distinct invoice date. Gaps are not filled, and there is no unknown member."""
    days = (
        lines.filter("invoice_date IS NOT NULL")
        .select(*alias_columns(full_date="to_date(invoice_date)"))
        .distinct()
    )
    attributes = alias_columns(
        date_key=date_key("full_date"),
        calendar_year="year(full_date)",
        calendar_quarter="quarter(full_date)",
        calendar_month="month(full_date)",
        month_name=month_name("full_date"),
        week_of_year="weekofyear(full_date)",
        day_of_month="dayofmonth(full_date)",
        day_name=day_name("full_date"),
        day_of_week="dayofweek(full_date)",
        is_weekend=weekend_flag("full_date"),
    )
    return conform_to_schema(days.select("full_date", *attributes), DIM_DATE_SCHEMA)


DIMENSION_TABLES = (DATE_TABLE, *(dim.table for dim in TEXT_DIMENSIONS))


def day_number_sql(timestamp_expr: str) -> str:
    """Return SQL for days since the epoch as a string, which is how `count_dimension_members` encodes dates."""
    return f"string(unix_date(to_date({timestamp_expr})))"


def _explode_members(member_exprs: Mapping[str, tuple[str, str]]) -> Column:
    """Generate one row per dimension from the SQL expressions for its value and description."""
    rows = ", ".join(
        f"'{name}', {value}, string({description})"
        for name, (value, description) in member_exprs.items()
    )
    return F.expr(f"stack({len(member_exprs)}, {rows})").alias(
        "dimension", "value", "product_description"
    )


def count_dimension_members(lines: DataFrame) -> DataFrame:
    """Count `lines` per `dimension` and case-sensitive `value`, and also per description for products.

    This single pass over the cleaned lines is enough to both build and validate the dimensions.
    """
    member_exprs = {"date": (day_number_sql("invoice_date"), "NULL")}
    for dim in TEXT_DIMENSIONS:
        member_exprs[dim.name] = dim.line_column, (
            "product_description" if dim.has_description else "NULL"
        )
    members = lines.select(_explode_members(member_exprs))
    return members.groupBy(*members.columns).agg(*alias_columns(lines="count(*)"))


def dimensions_from(counts: DataFrame) -> Dimensions:
    """Build all four dimensions, keyed by table name, from materialized `count_dimension_members` output.

    A single sort assigns the surrogate keys of all text dimensions.
    """
    known_counts = counts.filter(f"dimension != 'date' AND upper(value) != '{UNKNOWN}'")
    known_df = most_frequent_value(
        known_counts, "value", "product_description", "lines", within=["dimension"]
    )
    unknown = _explode_members(
        {
            dim.name: (repr(dim.unknown_member), repr(UNKNOWN_PRODUCT))
            for dim in TEXT_DIMENSIONS
        }
    )
    members = union_by_name(
        [
            counts.sparkSession.range(1, numPartitions=1).select(unknown),
            known_df.fillna(NO_DESCRIPTION),
        ]
    )
    is_known = F.upper("value") != UNKNOWN
    numbered = number_rows(members, "number", ["dimension", is_known, F.upper("value")])
    start_rows = dict(
        numbered.filter(~is_known).select("dimension", "number").collect()
    )

    days = counts.filter("dimension = 'date'").select(
        *alias_columns(invoice_date="date_from_unix_date(try_cast(value AS int))")
    )
    dimensions = {DATE_TABLE: build_dim_date(days)}
    for dim in TEXT_DIMENSIONS:
        columns = alias_columns(
            **{
                dim.key: f"number - {start_rows[dim.name] - UNKNOWN_KEY}",
                dim.member_column: "value",
            }
        )
        description_cols = ["product_description"] if dim.has_description else []
        dimensions[dim.table] = numbered.filter(F.col("dimension") == dim.name).select(
            *columns, *description_cols
        )
    return dimensions


def build_dimensions(lines: DataFrame) -> Dimensions:
    """Build all four dimensions, keyed by table name, in a single pass over the cleaned lines."""
    return dimensions_from(materialize(count_dimension_members(lines)))


def upsert_products(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` products into the `existing` dimension, preserving the keys that facts already reference.

    Matched products get the incoming description. If a stock code is duplicated, only its lowest key is updated.
    `action` marks each row as inserted, updated or unchanged, and `prior_key` holds its key before the upsert.
    """
    incoming = incoming.filter(F.col("stock_code") != UNKNOWN)
    updates = incoming.select(
        *alias_columns(
            member_value="upper(stock_code)", current_description="product_description"
        )
    ).join(PRODUCT_DIM.keys_by_value(existing), "member_value")
    is_stale = "current_description IS NOT NULL AND NOT current_description <=> product_description"
    refreshed = existing.join(updates, "product_key", "left").select(
        *alias_columns(
            product_key="product_key",
            prior_key="product_key",
            stock_code="stock_code",
            product_description="coalesce(current_description, product_description)",
            action=f"if({is_stale}, 'updated', 'unchanged')",
        )
    )
    return union_by_name(
        [
            refreshed,
            PRODUCT_DIM.additions(existing, incoming).withColumn(
                "action", F.lit("inserted")
            ),
        ]
    )


def upsert_customers(existing: DataFrame, staging: DataFrame) -> DataFrame:
    """Append staged customer IDs missing from the `existing` dimension, upper-cased and flagged with `is_new`."""
    staged_ids = staging.select(
        fill_unknown(match_key("customer_id")).alias("customer_id")
    ).distinct()
    inserts = CUSTOMER_DIM.additions(existing, staged_ids)
    return union_by_name(
        [
            existing.withColumn("is_new", F.lit(False)),
            inserts.withColumn("is_new", F.lit(True)),
        ]
    )
