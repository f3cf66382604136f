"""Threshold-based quality rules, compiled into a single projection of built-in Spark expressions.

The rules need no shuffles or UDFs, so they cost one scan regardless of how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricewright.llm.frames import (
    WORD_PATTERN,
    repartition_small_input,
    bind_once,
    require,
    text_or_empty,
    with_struct_fields,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on as was by at this from are "
    "der die das und ist zu den von mit nicht sich des auf für ein eine "
    "le la les de et un une du est que qui dans pour par avec "
    "el los las y en del se por con para no lo es"
).split()
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the `METRICS`, or on its ratio to the metric `per`."""

    name: str
    measure: str
    per: str | None = None
    lowest: float | None = None
    highest: float | None = None

    def __post_init__(self) -> None:
        require(
            self.measure in METRICS and self.per in (None, *METRICS),
            f"{self.name} names an unknown measure",
        )

    def broken(self, metrics: Column) -> Column:
        """Check for a violation. Ratios use integer cross-multiplication, so boundary values and 0 / 0 both pass."""
        value = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)
        is_violated = lit(False)
        for bound, sign in ((self.lowest, -1), (self.highest, 1)):
            if bound is not None:
                threshold = Fraction(bound).limit_denominator(1_000_000)
                is_violated |= (
                    value * threshold.denominator - denominator * threshold.numerator
                ) * sign > 0
        return is_violated


BASE_RULES = (
    Rule("too_short", "n_words", lowest=20),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", highest=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", lowest=2, highest=12),
    Rule("symbols", "n_symbols", per="n_words", highest=0.2),
    Rule("few_stop_words", "n_stop_words", per="n_words", lowest=0.03),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", highest=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", highest=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", highest=0.5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add columns for all `METRICS`, the names of the `failed_rules`, and `kept`, which is true if no rule failed.

    - `word_chars` counts the code points in words; `n_symbols` counts characters matching `SYMBOL_PATTERN`.
    - `n_stop_words` counts words that match a stop word, either as given or capitalized.
    - `n_repeat_words` counts words covered by 8-grams repeated in the text, including the first occurrence.
    - Lines are split on line feeds and must contain a word to count. `n_dup_lines` counts duplicates of earlier lines.

    Each row is evaluated independently, so null ids and duplicate rows do not affect the result. All metrics
    are 0 for a null or empty text. The cost is O(n log n) for a text of n words.
    """

    def evaluate_rules(metrics: Column) -> Column:
        failed_rules = _failed_rules(metrics, rules)
        metric_cols = (metrics[name].alias(name) for name in METRICS)
        return struct(
            *metric_cols,
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(
        repartition_small_input(docs),
        bind_once(_compute_metrics(stop_words), evaluate_rules),
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `apply_rules` marks as `kept`, with the input schema unchanged."""
    passes_rules = bind_once(
        _compute_metrics(stop_words),
        lambda metrics: size(_failed_rules(metrics, rules)) == 0,
    )
    return docs.filter(passes_rules)


def _failed_rules(metrics: Column, rules: Sequence[Rule]) -> Column:
    rule_names = array(*(when(rule.broken(metrics), rule.name) for rule in rules))
    return array_compact(rule_names.cast("array<string>"))


def _compute_metrics(stop_words: Collection[str]) -> Column:
    text = text_or_empty()
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def build_metrics_struct(words: Column, lines: Column) -> Column:
        metric_cols = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: substring(ltrim(line), 1, 1).isin(*"-*•"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(metric_cols[name].cast("bigint").alias(name) for name in METRICS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(
            all_lines, lambda lines: build_metrics_struct(words, lines)
        ),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams, found by sorting. Most texts have no duplicate hashes and skip the sort."""

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, idx - 1)["words"],
                get(sorted_ngrams, idx + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, idx: least(lit(REPEAT_WINDOW), start - get(starts, idx - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(sequence(lit(1), size(words) - (REPEAT_WINDOW - 1)), build_ngram)
    n_covered = bind_once(
        bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    has_duplicate_hashes = bind_once(
        _hash_ngrams(words, REPEAT_WINDOW),
        lambda hashes: size(array_distinct(hashes)) < size(hashes),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(has_duplicate_hashes, n_covered)
        .otherwise(0)
    )


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Hash each n-gram recursively from its two halves, to avoid materializing the n-grams."""
    shift = ngram_size // 2

    def combine_hashes(half_hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(half_hashes, start, size(half_hashes) - shift)
            for start in (1, 1 + shift)
        )
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return (
        bind_once(_hash_ngrams(words, ngram_size - shift), combine_hashes)
        if shift
        else words
    )
