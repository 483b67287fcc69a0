"""Parse CSV files of any size into numbered records.

Spark's CSV reader does not expose a record's position in its file, and in multiline mode it reads each file in
a single task. This module scans files once as plain text, in blocks, and uses window functions to detect
continuation lines. Only one summary row per block is needed to carry state across a file's blocks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize
from tallyhouse.sources.archives import file_id_from_path

LINES_PER_BLOCK = 20_000
LONGEST_RECORD_BYTES = 8 << 20

# CSV dialect: comma-delimited, optionally quoted fields, inner quotes escaped by doubling. Possessive
# quantifiers avoid backtracking and stack overflows on very long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',(?:"({_QUOTED_TEXT_PATTERN})"?)?([^,]*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)


def add_line_locations(text_df: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Select `file_id` (the path by default), `block` and `text` from a batch or streaming text scan."""
    id_expr = file_id_from_path() if file_id is None else file_id
    return text_df.select(id_expr, "_metadata.file_block_start", "value").toDF(
        "file_id", "block", "text"
    )


def scan_lines(
    spark: SparkSession, folder: str, file_id: Column | None = None
) -> DataFrame:
    """Read the lines of all files in `folder` with their file id and block. Spark splits large files into blocks."""
    return add_line_locations(spark.read.text(folder, lineSep="\n"), file_id)


def extract_archive_lines(archive_df: DataFrame) -> DataFrame:
    """Explode a table of `file_id` and `file_text` into lines with their file id and block."""
    lines = archive_df.select(
        "file_id", F.posexplode(F.split("file_text", "\n")).alias("line", "text")
    )
    return lines.selectExpr("file_id", f"line div {LINES_PER_BLOCK} AS block", "text")


def split_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records with `file_id`, `record_no`, starting `line_no`, `record` and `fields`.

    `lines` must still be in scan order. The header is record 0, empty lines are skipped, and records may end in
    LF or CRLF. A multiline record over `LONGEST_RECORD_BYTES` is assumed to have an unclosed quote and is not
    assembled. Each of its lines is returned unparsed and flagged `unclosed`, and all but the first `continues`.
    """
    numbered_df = _number_records(lines).filter("is_start OR continues")
    is_single_line = F.expr("is_start AND NOT opens")
    record_key = ["file_id", "record_no"]
    sizes_df = (
        numbered_df.filter(~is_single_line)
        .groupBy(*record_key)
        .agg(*alias_columns(size="sum(octet_length(text) + 1)"))
    )
    multiline_df = lookup(
        numbered_df.filter(~is_single_line),
        materialize(sizes_df.filter(f"size > {LONGEST_RECORD_BYTES}")),
        record_key,
    )

    sorted_lines = F.expr("array_sort(collect_list(struct(line_no, text))).text")
    record_aggs = alias_columns(
        line_no="min(line_no)", text=F.array_join(sorted_lines, "\n")
    )
    assembled_df = (
        multiline_df.filter("size IS NULL").groupBy(*record_key).agg(*record_aggs)
    )
    text_without_cr = F.coalesce(
        F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")),
        "text",
    )
    records_df = (
        numbered_df.filter(is_single_line)
        .select(*assembled_df.columns)
        .union(assembled_df)
        .withColumn("text", text_without_cr)
    )
    parsed_df = records_df.select(
        "*",
        *alias_columns(
            fields=_parse_fields("text"), unclosed="false", continues="false"
        ),
    )
    oversized_df = multiline_df.filter("size IS NOT NULL").select(
        *records_df.columns, *alias_columns(unclosed="true"), "continues"
    )
    return union_by_name([parsed_df, oversized_df]).withColumnRenamed("text", "record")


def _parse_fields(record: str) -> Column:
    prefixed = F.concat(F.lit(","), record)
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(prefixed, F.lit(_FIELD_PATTERN), group) for group in (1, 2)
    )
    unescaped_fields = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda text, rest: F.concat(F.replace(text, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(F.contains(record, F.lit('"')), unescaped_fields).otherwise(
        F.split(record, ",")
    )


def _with_quote_state(pieces: DataFrame, window: WindowSpec) -> DataFrame:
    """Track the quote state across consecutive text segments, which may be lines or whole blocks.

    `opens` is true if a segment that starts outside quotes ends inside them. `settles` is true if its end state
    is independent of its start state; otherwise starting inside quotes inverts the end state. Adds `opened` and
    `settled`, the same two flags for all preceding segments combined.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    counted_df = pieces.withColumn("turns", F.count_if("opens").over(preceding_window))
    last_settled_df = counted_df.withColumn(
        "last_settled", F.expr("max(if(settles, turns, NULL))").over(preceding_window)
    )
    state_cols = alias_columns(
        opened="(turns - coalesce(last_settled, 0)) % 2 = 1",
        settled="last_settled IS NOT NULL",
    )
    return last_settled_df.select(*pieces.columns, *state_cols)


def _number_records(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    has_quote = text.contains('"')
    opens_quote = has_quote & text.rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_in_quotes = ~has_quote | F.concat(F.lit('"'), text).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    quote_cols = alias_columns(
        line=F.monotonically_increasing_id(),
        opens=opens_quote,
        settles=opens_quote == stays_in_quotes,
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("line")
    line_state_df = _with_quote_state(
        lines.select("*", *quote_cols), block_window
    ).withColumn("has_text", ~text.isin("", "\r"))

    # A block's initial quote state is not known yet, so compute the line state for both cases.
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cases = {
        case: F.struct(
            *alias_columns(
                continues=in_quotes,
                records=F.expr(f"count_if(has_text AND NOT {in_quotes})").over(
                    running_window
                ),
            )
        )
        for case, in_quotes in {
            "from_outside": "opened",
            "from_inside": "(opened = settled)",
        }.items()
    }
    passthrough_cols = ["file_id", "block", "text", "has_text", "opens", "settles"]
    line_state_df = materialize(
        line_state_df.select(
            *passthrough_cols,
            *alias_columns(line=F.count("*").over(running_window), **cases),
        )
    )

    blocks_df = line_state_df.groupBy("file_id", "block").agg(
        *alias_columns(
            lines="count(*)",
            records_from_outside="max(from_outside.records)",
            records_from_inside="max(from_inside.records)",
            opens="max_by(opens != (from_outside.continues AND NOT settles), line)",
            settles="bool_or(settles)",
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    block_sizes = {
        "earlier_records": "if(opened, records_from_inside, records_from_outside)",
        "earlier_lines": "lines",
    }
    offsets = {
        name: F.sum(F.expr(size)).over(file_window) - F.expr(size)
        for name, size in block_sizes.items()
    }
    block_state_df = _with_quote_state(blocks_df, file_window).select(
        "file_id", "block", *alias_columns(entered_inside="opened", **offsets)
    )
    joined_df = lookup(
        line_state_df, materialize(block_state_df), ["file_id", "block"], "inner"
    )
    return joined_df.withColumn(
        "actual", F.expr("if(entered_inside, from_inside, from_outside)")
    ).select(
        "file_id",
        "text",
        "opens",
        *alias_columns(
            continues="actual.continues",
            is_start="has_text AND NOT actual.continues",
            record_no="earlier_records + actual.records - 1",
            line_no="earlier_lines + line",
        ),
    )
