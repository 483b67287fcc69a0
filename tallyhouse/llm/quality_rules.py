"""Heuristic quality rules, defined as thresholds and compiled into a single projection of built-in expressions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import unique_column_name

SYMBOLS = "#*$%&|<>"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, Spanish and French.
STOP_WORDS = (
    *"the of and to in a is that it for was on are as with be have this by from".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la que el en y los del se las por un para con no una su al lo".split(),
    *"le les et du une est qui dans pour pas au sur par".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """A metric name and its allowed range, with inclusive bounds."""

    measure: str
    least: float | None = None
    most: float | None = None


# Ratio metrics that rules can reference in addition to the raw counts, as (numerator, denominator).
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

# Baseline rules that any prose should pass: a minimum length and a limit on repetition.
BASE_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("repeat_word_share", most=0.5),
)

# Thresholds adapted from Rae et al. (2021), relaxed for languages other than English.
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("stop_word_share", least=0.03),
    QualityRule("capital_share", most=0.4),
    QualityRule("duplicate_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Used directly in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""
    n_trigrams = F.size(words) - 2
    trigrams = F.transform(
        F.slice(words, 1, n_trigrams),
        lambda word, position: F.struct(
            F.concat_ws(" ", word, words[position + 1], words[position + 2]).alias(
                "words"
            ),
            position.alias("place"),
        ),
    )

    def find_repeated_positions(sorted_trigrams: Column) -> Column:
        def matches_neighbor(trigram: Column, i: Column) -> Column:
            return (trigram.words == F.get(sorted_trigrams, i - 1).words) | (
                trigram.words == F.get(sorted_trigrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_trigrams, matches_neighbor).place)

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, i: F.least(position - F.get(positions, i - 1), F.lit(3)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        n_trigrams > 1,
        _evaluate_once(
            _evaluate_once(F.sort_array(trigrams), find_repeated_positions),
            count_covered_words,
        ),
    ).otherwise(0)


def _build_count_columns(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_matching_bytes(pattern: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, pattern, "")
        )

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matching_bytes(f"[{SYMBOLS}]+"),
        "n_capitals": count_matching_bytes("[A-Z]+"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*\z"),
    }


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIO_METRICS:
        value = F.try_divide(*(counts[name] for name in RATIO_METRICS[rule.measure]))
    else:
        value = counts[rule.measure]
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, `failed_rules` (the metric names of violated rules) and `kept` (true if none failed).

    Words are split on ASCII whitespace. Lines are split on line feeds, and lines without a word are skipped. The
    statistics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals` (A-Z), `n_stop_words`,
    `n_repeat_words` (words in repeated trigrams), `n_lines`, `n_dup_lines` (duplicates of an earlier line),
    `n_bullet_lines` and `n_ellipsis_lines`. No shuffle or Python UDF is needed.

    Null text is treated as empty, so all its counts are zero. Thresholds are inclusive, and a ratio with a zero
    denominator never violates a rule. Long texts are not truncated; the cost is dominated by sorting their trigrams.
    Rows are evaluated independently, so duplicates get the same result and empty input gives empty output. Other
    columns pass through, but any with the same name as an output column are overwritten.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    count_names = list(_build_count_columns(text, words, lines, stop_words))
    if unknown_metrics := {rule.measure for rule in rules} - {
        *count_names,
        *RATIO_METRICS,
    }:
        raise ValueError(f"No such measures: {', '.join(sorted(unknown_metrics))}")

    def compute_counts(parsed: Column) -> Column:
        counts = _build_count_columns(text, parsed.words, parsed.lines, stop_words)
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            F.when(_violates_rule(rule, counts), rule.measure) for rule in rules
        ]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    temp_column = unique_column_name(docs, "judged")
    evaluated = docs.withColumn(
        temp_column,
        _evaluate_once(
            _evaluate_once(
                F.struct(words.alias("words"), lines.alias("lines")), compute_counts
            ),
            evaluate_rules,
        ),
    )
    return evaluated.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in (*count_names, "failed_rules", "kept")
        }
    ).drop(temp_column)
