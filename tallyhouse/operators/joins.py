"""Equi-joins that broadcast a table only if its measured size fits, and salt hot keys otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize
from tallyhouse.session import (
    broadcast_capacity,
    broadcast_limit,
    run_in_parallel,
    get_shuffle_partitions,
)

# Rows from each side per tile of a many-to-many join.
TILE_ROWS = 1_000

# A Bloom filter is broadcast as 16-byte rows, so its maximum size is 16 MB, which covers five million keys.
BLOOM_KEYS_PER_WORD = 5
MOST_BLOOM_WORDS = 1_000_000

# Keys per row of a packed broadcast, and how many times more keys packing fits in the same memory.
KEYS_PER_PACKED_ROW = 16
PACKING_COMPRESSION_RATIO = 3


def _size_in_bytes_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind.fields
        )
    if isinstance(kind, ArrayType):
        element_size = _size_in_bytes_sql("element", kind.elementType)
        return f"16L + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8L"


def measure_table_sizes(*tables: DataFrame) -> list[int]:
    """Measure each table's data size in bytes, in a single job that reads each table once."""

    def compute_row_sizes(index: int, table: DataFrame) -> DataFrame:
        size_expr = " + ".join(
            _size_in_bytes_sql(f"`{field.name}`", field.dataType)
            for field in table.schema
        )
        return table.select(*alias_columns(place=str(index), size=size_expr))

    total_exprs = (
        f"coalesce(sum(if(place = {index}, size, 0)), 0)"
        for index in range(len(tables))
    )
    return list(
        union_by_name(starmap(compute_row_sizes, enumerate(tables)))
        .selectExpr(*total_exprs)
        .first()
    )


def _check_broadcast_fit(
    *tables: DataFrame, bulky: bool = False
) -> tuple[list[bool], list[bool]]:
    """Return whether each table fits a regular broadcast, and whether it fits a packed one (only if `bulky`)."""
    limit = (broadcast_capacity if bulky else broadcast_limit)(tables[0].sparkSession)
    sizes = [0] * len(tables) if limit < 0 else measure_table_sizes(*tables)
    return [size <= limit for size in sizes], [
        bulky and size <= limit * PACKING_COMPRESSION_RATIO for size in sizes
    ]


def fits_broadcast(*tables: DataFrame, bulky: bool = False) -> bool:
    """Whether every table measures no more than `spark.sql.autoBroadcastJoinThreshold`. This reads each once.

    For a join to `bulky` rows, whose shuffle would cost far more, the limit is the `broadcast_capacity` instead.
    """
    fits, _ = _check_broadcast_fit(*tables, bulky=bulky)
    return all(fits)


def fits_packed_broadcast(*tables: DataFrame) -> bool:
    """Return whether a single-key left `lookup` in each table avoids shuffling `bulky` rows. Reads each table once."""
    _, fits_packed = _check_broadcast_fit(*tables, bulky=True)
    return all(fits_packed)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named columns, keeping the left side's join keys. With `null_safe`, null matches null."""
    right_keys = {key: f"_right_{key}" for key in on}
    eq_op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(
            f"{key} {eq_op} {right_key}" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class LookupTable:
    """A table with at most one row per join key, and the options for joining to it."""

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    null_safe: bool = False

    @property
    def is_packable(self) -> bool:
        """Whether the join can use a packed broadcast: a left join on a single key that is not null-safe."""
        return self.how == "left" and len(self.on) == 1 and not self.null_safe


def _broadcast_join_packed(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join to a table broadcast as buckets of short arrays, avoiding most of a hash table's per-key overhead."""
    bucket_expr = f"pmod(xxhash64({key}), {table.count() // KEYS_PER_PACKED_ROW + 1})"
    entries = F.sort_array(F.collect_list(F.struct(*table.columns))).alias("entries")
    array_cols = {f"_packed_{name}": F.col("entries")[name] for name in table.columns}
    buckets = (
        table.filter(F.isnotnull(key))
        .groupBy(*alias_columns(_bucket=bucket_expr))
        .agg(entries)
    )
    packed = materialize(buckets.select("_bucket", *alias_columns(**array_cols)))
    index_expr = f"int(array_position(_packed_{key}, {key})) - 1"
    value_cols = {
        name: F.expr(f"get(_packed_{name}, {index_expr})")
        for name in table.columns
        if name != key
    }
    joined = rows.join(F.broadcast(packed), F.expr(f"_bucket = {bucket_expr}"), "left")
    return joined.select("*", *alias_columns(**value_cols)).drop(*packed.columns)


def join_lookup_tables(
    rows: DataFrame, tables: Sequence[LookupTable], *, bulky: bool = False
) -> DataFrame:
    """Join `rows` to several lookup tables. Every join key must already be a column of `rows`.

    Tables that fit are broadcast. Larger ones are shuffled, with the hot keys of `rows` (including null)
    salted across several tasks. Either side may be read twice, so pass stored or materialized DataFrames.
    See `fits_broadcast` and `fits_packed_broadcast` for `bulky`.
    """
    for spec in tables:
        # Salts are derived from a hash of the key, and equal numbers of different types hash differently.
        if any(
            dict(rows.dtypes)[key] != dict(spec.table.dtypes)[key] for key in spec.on
        ):
            raise TypeError(
                f"The keys {', '.join(spec.on)} must have the same types on both sides"
            )
    fits, fits_packed = _check_broadcast_fit(
        *(spec.table for spec in tables), bulky=bulky
    )
    use_packed = [
        spec.is_packable and fits_packed[index] and not fits[index]
        for index, spec in enumerate(tables)
    ]

    def find_hot_keys_if_shuffled(index: int) -> HotKeys | None:
        return (
            None
            if fits[index] or use_packed[index]
            else HotKeys.find(rows, tables[index].on)
        )

    joined = rows
    hot_keys_per_table = run_in_parallel(
        rows.sparkSession, find_hot_keys_if_shuffled, range(len(tables))
    )
    for spec, is_packed, hot_keys in zip(
        tables, use_packed, hot_keys_per_table, strict=True
    ):
        if is_packed:
            joined = _broadcast_join_packed(joined, spec.table, *spec.on)
            continue
        if hot_keys is None:
            joined = equi_join(
                joined, F.broadcast(spec.table), spec.on, spec.how, spec.null_safe
            )
            continue
        # Force a sort-merge join so Spark does not broadcast the table based on a size estimate from compressed files.
        replicated = hot_keys.replicate(spec.table, spec.on).hint("merge")
        join_keys = [*spec.on, *hot_keys.salt_columns]
        joined = equi_join(
            hot_keys.scatter(joined, spec.on),
            replicated,
            join_keys,
            spec.how,
            spec.null_safe,
        )
        joined = joined.drop(*hot_keys.salt_columns)
    return joined


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    *,
    bulky: bool = False,
) -> DataFrame:
    """Join `rows` to a single lookup table. See `join_lookup_tables`."""
    return join_lookup_tables(
        rows, [LookupTable(table, on, how, null_safe)], bulky=bulky
    )


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (matched, unmatched) by the single integer column of `ids`. Null never matches.

    The ids are stored as a bitmap with 64 consecutive ids per word, so even a large set rarely forces a shuffle.
    """
    [id_col] = ids.columns
    word_col = alias_columns(_word=f"shiftright(bigint({id_col}), 6)")
    bit_expr = f"shiftleft(1L, int({id_col} & 63))"
    bitmap = materialize(
        ids.groupBy(*word_col).agg(*alias_columns(_bits=f"bit_or({bit_expr})"))
    )
    joined = lookup(rows.select("*", *word_col), bitmap, ["_word"], bulky=True)
    is_match = F.expr(f"coalesce(_bits & {bit_expr}, 0L) != 0")
    return joined.filter(is_match).drop(*bitmap.columns), joined.filter(~is_match).drop(
        *bitmap.columns
    )


def _build_bloom_filter(keys: DataFrame, words: int) -> tuple[DataFrame, str, str]:
    """Return a Bloom filter of `keys` as a table of 64-bit words, and SQL for a key's word index and four-bit mask."""
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    word_expr = f"pmod(shiftright({hash_expr}, 24), {words})"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    return (
        keys.groupBy(*alias_columns(_word=word_expr)).agg(
            *alias_columns(_bits=f"bit_or({mask_expr})")
        ),
        word_expr,
        mask_expr,
    )


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    bloom, word_expr, mask_expr = _build_bloom_filter(keys, words)
    return rows.join(
        F.broadcast(bloom),
        F.expr(f"_word = {word_expr} AND ({mask_expr}) & ~_bits = 0"),
        "left_semi",
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose key may be in `keys` and those whose key is not.

    The Bloom filter's size is capped, so the false positive rate rises beyond five million keys.
    Pass stored or materialized `keys`, with the same column types as in `rows`.
    """
    bloom, word_expr, mask_expr = _build_bloom_filter(
        keys, min(keys.count() // BLOOM_KEYS_PER_WORD + 1, MOST_BLOOM_WORDS)
    )
    joined = rows.join(
        F.broadcast(materialize(bloom)), F.expr(f"_word = {word_expr}"), "left"
    )
    might_contain = F.expr(f"({mask_expr}) & ~coalesce(_bits, 0L) = 0")
    return joined.filter(might_contain).drop(*bloom.columns), joined.filter(
        ~might_contain
    ).drop(*bloom.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter out rows whose key is not in `keys`. Some may remain, so the downstream step must ignore them.

    Small key sets are broadcast in an IN filter, which Spark pushes down to the scan more reliably than a join.
    Larger ones use a Bloom filter with a false positive rate of about 1%. Only sets too large for that need a
    shuffle, as a semi-join with hot keys salted. Pass stored or materialized `keys`.
    """
    if fits_broadcast(keys):
        return rows.filter(F.struct(*keys.columns).isin(F.broadcast(keys)))
    keys = keys.withColumns(
        {
            name: F.col(name).try_cast(rows.schema[name].dataType)
            for name in keys.columns
        }
    )
    words = keys.count() // BLOOM_KEYS_PER_WORD + 1
    if words <= MOST_BLOOM_WORDS:
        return _apply_bloom_filter(rows, keys, words)
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that spreads each hot key's matches across multiple tasks.

    A hot key's rows are hashed into bands on both sides, and each pair of bands (a tile) is joined independently.
    Both sides are read several times, so pass stored or materialized DataFrames.
    """
    all_keys = union_by_name(
        [
            left.select(*on, *alias_columns(on_left="true")),
            right.select(*on, *alias_columns(on_left="false")),
        ]
    )
    band_counts = all_keys.groupBy(*on).agg(
        *alias_columns(
            _left_bands=f"ceil(count_if(on_left) / {TILE_ROWS})",
            _right_bands=f"ceil(count_if(NOT on_left) / {TILE_ROWS})",
        )
    )
    hot_keys = materialize(band_counts.filter("_left_bands * _right_bands > 1"))
    if hot_keys.isEmpty():
        return left.join(right, list(on))
    tile_keys = [*on, "_left_band", "_right_band"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        band = F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce(_{side}_bands, 1)"))
        other_bands = F.expr(f"sequence(0, coalesce(_{other_side}_bands, 1) - 1)")
        return (
            lookup(df, hot_keys, on)
            .select(
                *df.columns,
                band.alias(f"_{side}_band"),
                F.explode(other_bands).alias(f"_{other_side}_band"),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        )

    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("_left_band", "_right_band")
