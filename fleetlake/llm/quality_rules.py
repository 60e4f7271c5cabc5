"""Heuristic quality rules, with each document's failures recorded as a bitmask.

Texts are scanned once to compute their metrics and set one bit per failed rule. The resulting metrics table is small
because it omits the texts, and all later analysis uses bitwise operations on it: what a policy keeps, what a new
version of the policy would change, and what each rule contributes.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from fleetlake.errors import SettingError
from fleetlake.llm.frames import with_struct_fields
from fleetlake.llm.text import TextMetrics, measure
from fleetlake.llm.workers import apply_text_udf

# Failure condition for each rule. A rule's position determines its bit, so append new rules and never change old ones.
RULES: dict[str, Callable[[TextMetrics], Column]] = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbol_noise": lambda m: 100 * m.n_symbols > 20 * m.word_chars,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "stuttering": lambda m: 100 * m.n_stutters > 30 * m.n_words,
    "shouting": lambda m: 100 * m.n_upper > 40 * m.word_chars,
    "mostly_digits": lambda m: 100 * m.n_digits > 50 * m.word_chars,
    "garbled": lambda m: 100 * m.n_garbled > 2 * m.word_chars,
    "some_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "letterless_words": lambda m: 100 * m.n_letterless_words > 20 * m.n_words,
    "odd_word_length": lambda m: (m.word_chars < 3 * m.n_words)
    | (m.word_chars > 10 * m.n_words),
    "unfinished_lines": lambda m: 100 * m.n_open_lines > 88 * m.n_lines,
    "short": lambda m: m.n_words < 50,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A text is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown_rules := set(self.rules) - set(RULES):
            raise SettingError(f"there are no rules named {sorted(unknown_rules)}")

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return reduce(operator.or_, (RULE_BITS[name] for name in self.rules), 0)

    def objections(self) -> Column:
        """Return `failed_bits` masked to this policy's rules."""
        return col("failed_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return self.objections() == 0


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_passages"))
# Rejects only text that is clearly unusable in any domain, and leaves borderline cases to a trained classifier.
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_noise",
        "repeated_lines",
        "stuttering",
        "shouting",
        "mostly_digits",
        "garbled",
    ),
)
# Keeps only continuous prose. Tables, code, lists and short notes are also rejected.
PROSE_ONLY_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "some_symbols",
        "letterless_words",
        "odd_word_length",
        "unfinished_lines",
        "short",
    ),
)


def with_quality_metrics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the `TextMetrics` of each full text, and `failed_bits`, a bitmask of the rules that it fails.

    A null or empty text has all metrics 0 and fails `few_words`. A ratio exactly at a rule's threshold passes.
    Rows are processed independently, without a shuffle, including duplicates and rows with a null id. Empty input
    gives empty output. Other columns are preserved unless an added column has the same name.
    """
    metrics_type = pa.struct([(name, pa.int64()) for name in TextMetrics._fields])
    metric_columns = TextMetrics(*map(col, TextMetrics._fields))
    failure_bits = [
        when(predicate(metric_columns), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    ]
    metrics_df = with_struct_fields(docs, apply_text_udf(measure, metrics_type, text))
    return metrics_df.withColumn(
        "failed_bits", reduce(lambda a, b: a.bitwiseOR(b), failure_bits).cast("long")
    )


def write_quality_metrics(
    docs: DataFrame, path: str, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids, metrics and failure bitmasks of `docs` to a new Parquet table at `path`, and return it."""
    with_quality_metrics(docs.select(id_column, text), text=text).drop(
        text
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `kept`, `policy_version` and `reasons`, a comma-separated list of the policy's rules that the row fails."""
    failed_rules = [
        when(col("failed_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "reasons": concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, *, text: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, with their columns unchanged."""
    wrapped_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return with_quality_metrics(wrapped_df).filter(policy.keeps()).select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it, and the documents and words that it alone would reject.

    For a rule `in_policy`, the latter would be recovered by removing it; for any other, they would be lost by adding
    it. `always_with` is a bitmask of the other rules that fail whenever this one does, which identifies redundant
    rules. Empty input gives zero counts.
    """
    bitmask_counts_df = metrics_df.groupBy("failed_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def build_rule_stats(name: str, bit: int) -> Column:
        fails_rule = col("failed_bits").bitwiseAND(bit) != 0
        is_sole_failure = fails_rule & (policy.objections().bitwiseAND(~bit) == 0)
        cooccurring_bits = bit_and(
            when(fails_rule, col("failed_bits").bitwiseAND(~bit))
        )
        return struct(
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("in_policy"),
            sum_if("documents", fails_rule).alias("failed"),
            sum_if("documents", is_sole_failure).alias("decided"),
            sum_if("words", is_sole_failure).alias("decided_words"),
            coalesce(cooccurring_bits, lit(0)).alias("always_with"),
        )

    report_df = bitmask_counts_df.agg(
        array(*(build_rule_stats(name, bit) for name, bit in RULE_BITS.items())).alias(
            "rules"
        )
    )
    return report_df.select(inline("rules"))


def compare_policies(
    metrics_df: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count the documents and words for each observed combination of `kept_before` and `kept_after`."""
    grouped = metrics_df.groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    )
    return grouped.agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
