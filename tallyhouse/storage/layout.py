"""Parquet file layouts that speed up lookups through partition pruning and data skipping.

Tables are partitioned by month, so a lookup that filters on month lists only that partition. Rows are sorted
within each partition, so row group and page statistics skip most data by day and status. Bloom filters
cover values that are not clustered by the sort order, such as invoice numbers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.schemas import ANALYTICS_TABLE, CLEANED_TABLE, FACT_TABLE
from tallyhouse.session import LOAD_SPLIT_BYTES

MONTH_COLUMN = "month_key"

# Parquet v2 delta-encodes ids and timestamps. Row groups match the load split size so that files are splittable.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(LOAD_SPLIT_BYTES),
}

# Number of candidate Bloom filter sizes, halving from 1 MB. With the default of 5, even tiny files use 64 KB per filter.
_BLOOM_FILTER_SIZES = 11


@dataclass(frozen=True)
class Layout:
    """Partitioning, sort order and Bloom filter columns for a table.

    Parquet can only test stored values for equality, so each column in `text_lookups` is also stored
    in upper case, as `<name>_upper`, to support case-insensitive lookups.
    """

    time: str
    sort_by: Sequence[str]
    text_lookups: Sequence[str]
    key_lookups: Sequence[str] = ()

    @property
    def _month(self) -> str:
        return f"year({self.time}) * 100 + month({self.time})"

    @property
    def lookup_columns(self) -> dict[str, str]:
        """The derived columns added by this layout, mapped to their SQL expressions."""
        return {
            MONTH_COLUMN: self._month,
            **{f"{name}_upper": f"upper({name})" for name in self.text_lookups},
        }

    def arrange(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Add lookup columns, range-partition and sort. The sort key ends in a unique id, so skewed days can be split.

        Set `clustered` to skip the shuffle if the input is already clustered by time, e.g. by another table's layout.
        Each task then writes one file per month in its data.
        """
        sort_columns = [MONTH_COLUMN, *self.sort_by]
        enriched_df = df.drop(*self.lookup_columns).select(
            "*", *alias_columns(**self.lookup_columns)
        )
        return (
            enriched_df if clustered else enriched_df.repartitionByRange(*sort_columns)
        ).sortWithinPartitions(*sort_columns)

    def months_of(self, df: DataFrame) -> list[int | None]:
        """Return the distinct month partition values in `df`, including None for undated rows."""
        return [month for (month,) in df.selectExpr(self._month).distinct().collect()]

    @property
    def storage(self) -> dict:
        """Warehouse write options for this layout: monthly partitions and adaptively sized Bloom filters."""
        bloom_columns = [
            *(f"{name}_upper" for name in self.text_lookups),
            *self.key_lookups,
        ]
        bloom_flags = [
            *(f"enabled#{name}" for name in bloom_columns),
            "adaptive.enabled",
        ]
        bloom_options = {f"parquet.bloom.filter.{flag}": "true" for flag in bloom_flags}
        bloom_options |= {
            f"parquet.bloom.filter.candidates.number#{name}": str(_BLOOM_FILTER_SIZES)
            for name in bloom_columns
        }
        return {"partition_by": MONTH_COLUMN, "options": _FILE_OPTIONS | bloom_options}


def filter_month_partitions(df: DataFrame, months: Sequence[int | None]) -> DataFrame:
    """Filter `df` to the given month partitions, or return it unchanged if it has no month column."""
    if MONTH_COLUMN not in df.columns:
        return df
    return df.filter(
        F.coalesce(MONTH_COLUMN, F.lit(0)).isin([month or 0 for month in months])
    )


_LINE_LOOKUP_COLUMNS = ("invoice_no", "stock_code", "customer_id", "country")

LAYOUTS = {
    CLEANED_TABLE: Layout(
        "invoice_date",
        ("transaction_status", "invoice_date", "cleaned_id"),
        _LINE_LOOKUP_COLUMNS,
    ),
    ANALYTICS_TABLE: Layout(
        "invoice_date",
        ("invoice_date_only", "transaction_status", "country_upper", "analytics_id"),
        _LINE_LOOKUP_COLUMNS,
    ),
    FACT_TABLE: Layout(
        "invoice_datetime",
        ("date_key", "transaction_status", "customer_key", "product_key", "sales_key"),
        text_lookups=("invoice_no",),
        key_lookups=("customer_key", "product_key"),
    ),
}
