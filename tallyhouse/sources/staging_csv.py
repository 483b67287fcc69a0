"""The staging CSV format: dialect options, record validation and schema inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.schemas import BUSINESS_COLUMNS, BUSINESS_SCHEMA

# Options that make Spark's CSV reader and writer preserve string values exactly.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Required number and timestamp formats. Spark's casts alone would also accept padding and other formats.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TYPED_FIELDS = {
    "quantity": (_INTEGER_PATTERN, "int"),
    "invoice_date": (_TIMESTAMP_PATTERN, "timestamp_ntz"),
    "unit_price": (_DECIMAL_PATTERN, "decimal(12,4)"),
}

_LOCATION_COLUMNS = ("file_id", "record_no", "line_no", "continues")


def _parse_field(col_name: str, pattern: str, data_type: str) -> Column:
    return F.when(
        F.regexp_like(col_name, F.lit(pattern)),
        F.expr(f"try_cast({col_name} AS {data_type})"),
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each non-header record into typed business columns, with a `field_count` and a rejection `reason`.

    `reason` is null for a valid record. Otherwise it is `unclosed_quote`, `field_count` or the first column that
    fails to parse, and `record` holds the raw text.
    """
    field_exprs = {
        name: f"nullif(get(fields, {position}), '')"
        for position, name in enumerate(BUSINESS_COLUMNS)
    }
    raw_df = records_df.filter("record_no > 0 OR unclosed").select(
        *_LOCATION_COLUMNS,
        "record",
        "unclosed",
        *alias_columns(field_count="array_size(fields)", **field_exprs),
    )
    parsed_df = raw_df.withColumns(
        {f"_{name}": _parse_field(name, *spec) for name, spec in _TYPED_FIELDS.items()}
    )
    rejection_rules = {
        "unclosed_quote": "unclosed",
        "field_count": f"field_count != {len(BUSINESS_COLUMNS)}",
        **{name: f"{name} IS NOT NULL AND _{name} IS NULL" for name in _TYPED_FIELDS},
    }
    typed_cols = {
        name: f"_{name}" if name in _TYPED_FIELDS else name for name in BUSINESS_COLUMNS
    }
    return parsed_df.withColumn("reason", first_matching_label(rejection_rules)).select(
        *_LOCATION_COLUMNS,
        "reason",
        "field_count",
        *alias_columns(record="nvl2(reason, record, NULL)", **typed_cols),
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from the output of `parse_records`."""
    return parsed_df.filter("reason IS NULL").select(
        "file_id", "record_no", *BUSINESS_COLUMNS
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records from the output of `parse_records`, with the details needed to fix them upstream."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *_LOCATION_COLUMNS, "reason", "field_count", "record"
    )


def infer_csv_schema(records_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, to detect schema drift.

    Records whose field count differs from the header's are excluded. Grouping by field count puts them
    into groups without a header, so no join is needed.
    """
    fields_df = records_df.select(
        "file_id",
        "record_no",
        *alias_columns(width="size(fields)"),
        F.posexplode_outer("fields").alias("index", "field"),
    )
    has_value = F.expr("record_no > 0 AND field != ''")
    type_checks = {
        "integer": F.regexp_like("field", F.lit(_INTEGER_PATTERN)),
        "decimal": F.regexp_like("field", F.lit(_DECIMAL_PATTERN)),
        "timestamp": F.isnotnull(
            _parse_field("field", _TIMESTAMP_PATTERN, "timestamp_ntz")
        ),
    }
    column_stats_df = fields_df.groupBy(
        "file_id", "width", *alias_columns(position="index + 1")
    ).agg(
        *alias_columns(
            column_name="max(if(record_no = 0, field, NULL))",
            filled_values=F.count_if(has_value),
        ),
        *alias_columns(
            **{
                f"{type_name}_values": F.count_if(has_value & check)
                for type_name, check in type_checks.items()
            }
        ),
    )
    type_rules = {
        "empty": "filled_values = 0",
        **{
            type_name: f"{type_name}_values = filled_values"
            for type_name in type_checks
        },
    }
    return conform_to_schema(
        column_stats_df.filter("column_name IS NOT NULL").withColumn(
            "inferred_type", first_matching_label(type_rules, "text")
        ),
        f"""file_id {dict(records_df.dtypes)["file_id"]}, position int, column_name string, inferred_type string,
        filled_values bigint""",
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging export with Spark's CSV reader, failing on a header mismatch or a malformed record."""
    reader = spark.read.schema(BUSINESS_SCHEMA).options(**CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, lineSep="\n", mode="FAILFAST", enforceSchema=False
    )


def read_csv_inferred(
    spark: SparkSession, path: str, infer_types: bool = True
) -> DataFrame:
    """Read CSV files with column names from the header, inferring column types if `infer_types` is set."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, multiLine=True, inferSchema=infer_types
    )
