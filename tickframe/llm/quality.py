"""Rule-based quality filtering. Metrics are computed once per text, and rule failures are recorded in a bitmask.

Policies and ablations are evaluated on the bitmask, so they can run on stored results without rescanning the texts.
All logic uses native Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickframe.llm.frames import WORD_PATTERN, AliasedFrame, with_columns_evaluated_once

REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """A quality check whose failure condition, ``fails``, is a SQL predicate on the metric columns.

    Do not change the meaning of a ``bit`` while any stored results use it.
    """

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(4, "few_letters", "100 * n_letters < 60 * word_chars"),
    QualityRule(5, "shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule(6, "repeated_line_text", "100 * dup_line_chars > 30 * line_chars"),
    QualityRule(7, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(8, "too_long", "n_words > 100000"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A set of rules for rejecting documents. Publish changes as a new version to keep past results reproducible."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def violations(self, failed_rules: Column) -> Column:
        return failed_rules.bitwiseAND(lit(self.mask).cast("long"))


BASE_POLICY = QualityPolicy("1-base", RULES[:2])
STANDARD_POLICY = QualityPolicy("2-standard", RULES[:7])
STRICT_POLICY = QualityPolicy("3-strict", RULES)


def evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Add quality metrics for each full text and a ``failed_rules`` bitmask with one bit set per failed rule.

    Rows are evaluated independently, without a shuffle, so duplicate rows get identical results, ids may be null,
    and empty input returns no rows. A null text is treated as empty: all its metrics are 0 and it fails
    ``too_short``. The cost per text is dominated by sorting its word n-grams.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    aliased = AliasedFrame.of(docs)
    text = coalesce(aliased["text"], lit(""))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(aliased.rows, words=words),
        phrases=_sorted_ngrams(col("words")),
    )
    df = with_columns_evaluated_once(
        df, **_word_metrics(text, col("words"), col("phrases"))
    )
    df = with_columns_evaluated_once(
        df, lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    df = with_columns_evaluated_once(df, **_line_metrics(col("lines"))).drop(
        "words", "phrases", "lines"
    )
    metric_cols = df.columns[len(aliased.names) :]
    df = df.withColumns({name: col(name).cast("long") for name in metric_cols})
    failure_masks = [
        when(expr(rule.fails), rule.mask).otherwise(0).cast("long") for rule in rules
    ]
    return aliased.release(
        df, *metric_cols, failed_rules=sum(failure_masks, lit(0).cast("long"))
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a ``kept`` flag for rows that pass the policy and a ``policy`` column with its version."""
    aliased = AliasedFrame.of(rule_results)
    passes_policy = policy.violations(aliased["failed_rules"]) == 0
    return aliased.release(aliased.rows, kept=passes_policy, policy=lit(policy.version))


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, unchanged."""
    aliased = AliasedFrame.of(docs)
    rule_results = evaluate_rules(
        aliased.rows.withColumn("text", aliased["text"]), policy.rules
    )
    return aliased.release(apply_policy(rule_results, policy).filter("kept"))


def ablate_rules(
    rule_results: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Count the documents and words that would be kept if each rule alone were toggled.

    Toggling disables a rule that is in the policy and enables one that is not. ``always_with`` and ``ever_with`` are
    the bitwise AND and OR of ``failed_rules`` over the documents that fail the rule. Empty input returns no rows.
    """
    mask_stats = rule_results.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        struct(lit(rule.name).alias("rule"), lit(rule.mask).cast("long").alias("mask"))
        for rule in rules
    ]
    failed_rules = col("failed_rules")
    mask = col("mask")
    fails_rule = failed_rules.bitwiseAND(mask) != 0
    passes_policy = policy.violations(failed_rules) == 0
    passes_if_toggled = (
        failed_rules.bitwiseAND(mask.bitwiseXOR(lit(policy.mask).cast("long"))) == 0
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        mask_stats.select("*", inline(array(*rule_structs)))
        .groupBy("rule", "mask", (policy.violations(mask) != 0).alias("in_policy"))
        .agg(
            sum_if("documents", fails_rule).alias("failures"),
            sum_if("documents", passes_policy).alias("documents_kept"),
            sum_if("documents", passes_if_toggled).alias("documents_kept_if_switched"),
            sum_if("words", passes_policy).alias("words_kept"),
            sum_if("words", passes_if_toggled).alias("words_kept_if_switched"),
            bit_and(when(fails_rule, failed_rules)).alias("always_with"),
            bit_or(when(fails_rule, failed_rules)).alias("ever_with"),
        )
    )


def _word_metrics(text: Column, words: Column, ngrams: Column) -> dict[str, Column]:
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_letters": length(text) - length(regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_repeat_words": _count_repeated_words(ngrams),
    }


def _line_metrics(lines: Column) -> dict[str, Column]:
    line_chars = length(concat_ws("", lines))
    return {
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "line_chars": line_chars,
        "dup_line_chars": line_chars - length(concat_ws("", array_distinct(lines))),
    }


def _sorted_ngrams(words: Column) -> Column:
    """Return all n-grams of ``REPEAT_NGRAM_SIZE`` words with their positions, sorted so duplicates are adjacent."""
    count = greatest(size(words) - (REPEAT_NGRAM_SIZE - 1), lit(0))
    slices = [
        F.slice(words, shift + 1, count).alias(f"word_{shift}")
        for shift in range(REPEAT_NGRAM_SIZE)
    ]
    return sort_array(arrays_zip(*slices, _index_range(count).alias("position")))


def _count_repeated_words(ngrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        # Adjacent sorted n-grams most often differ in their last word, so compare it first.
        names = [f"word_{shift}" for shift in reversed(range(REPEAT_NGRAM_SIZE))]
        return reduce(
            lambda a, b: a & b,
            (ngrams[index][name] == ngrams[index + 1][name] for name in names),
        )

    def get_word_positions(index: Column) -> Column:
        starts = (ngrams[index]["position"], ngrams[index + 1]["position"])
        return array(
            *(start + shift for start in starts for shift in range(REPEAT_NGRAM_SIZE))
        )

    duplicate_indices = F.filter(
        _index_range(greatest(size(ngrams) - 1, lit(0))), equals_next
    )
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def _index_range(count: Column) -> Column:
    return F.slice(sequence(lit(0), count), 1, count)
