"""Document quality rules, with failures recorded as a bitmask in a metrics table.

Metrics are computed once per text, and each failed rule sets one bit of `failed_rules`. A policy is a mask over
those bits, so policy changes and rule ablations read only the small metrics table and never rescan the text.
Metrics use row-level built-in functions, require no shuffle and take O(n log n) time for n words.

Documents have a `doc_id` and a `text`. Null text is treated as empty and so fails the minimum word count. Rows
are evaluated independently, including duplicates and null ids, and empty input produces an empty result.
Long texts are not truncated, and a value exactly at a threshold passes. Other columns are ignored, regardless
of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.llm.columns import WORD_PATTERN, null_to_empty, pack_row, unpack_row

PHRASE_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A SQL failure predicate on the metrics. Stored results depend on `bit`, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words")
HIGH_SYMBOL_RATIO = Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = Rule(
    3,
    "repeated_lines",
    "100 * n_dup_lines > 30 * n_lines AND 5 * dup_line_chars > word_chars",
)
HIGH_UPPERCASE_RATIO = Rule(4, "shouting", "100 * n_capitals > 50 * n_letters")
LOW_LETTER_RATIO = Rule(5, "few_letters", "100 * n_letters < 60 * word_chars")
ABNORMAL_WORD_LENGTH = Rule(
    6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
TOO_LONG = Rule(7, "too_long", "n_words > 100000")

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    HIGH_SYMBOL_RATIO,
    REPEATED_LINES,
    HIGH_UPPERCASE_RATIO,
    LOW_LETTER_RATIO,
    ABNORMAL_WORD_LENGTH,
    TOO_LONG,
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return _rules_bitmask(self.rules)

    def keeps(self) -> Column:
        """Return a predicate for passing metrics rows. It raises if a row was not checked against every policy rule."""
        all_rules_checked = F.col("checked_rules").bitwiseAND(self.mask) == self.mask
        missing_rule_error = F.raise_error(
            f"the ledger lacks a rule of policy {self.version}"
        )
        return F.when(
            all_rules_checked, F.col("failed_rules").bitwiseAND(self.mask) == 0
        ).otherwise(missing_rule_error)


MINIMAL = Policy(1, (TOO_SHORT, REPEATED_PHRASES))
STANDARD = Policy(
    2,
    (
        *MINIMAL.rules,
        HIGH_SYMBOL_RATIO,
        REPEATED_LINES,
        HIGH_UPPERCASE_RATIO,
        LOW_LETTER_RATIO,
    ),
)
# This policy also rejects full-length books, and valid text in languages with long compounds or without spaces.
STRICT = Policy(3, RULES)


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per document with `doc_id`, the `checked_rules` and `failed_rules` bitmasks, and these metrics.

    - `n_words`, `word_chars`: number of words and of code points in them
    - `n_letters`, `n_capitals`: how many of those code points are letters and uppercase letters
    - `n_symbols`: number of characters from `#*$%&|<>`
    - `n_lines`: number of lines containing a word
    - `n_dup_lines`, `dup_line_chars`: number and total length of those lines that duplicate an earlier one
    - `n_repeat_words`: number of words covered by a word trigram that occurs more than once in the text
    """
    return _evaluate_rules(docs.select("doc_id", "text"), rules).select(
        "row.doc_id", "entry.*"
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add `kept`, `policy_version` and `rejected_by`, the comma-separated names of the failed policy rules."""
    failed_names = (
        F.when(F.col("failed_rules").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "rejected_by": F.concat_ws(",", *failed_names),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Metrics are computed inline, so no join is needed."""
    evaluated = _evaluate_rules(docs, policy.rules).select("row", "entry.*")
    return evaluated.filter(policy.keeps()).select(unpack_row(docs.columns))


def ablate(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule, count the documents that fail it and the documents and words recovered by removing it."""
    counts_by_mask = metrics_df.groupBy(
        F.col("failed_rules").bitwiseAND(policy.mask).alias("failed")
    ).agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
    rule_structs = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.mask).cast("bigint").alias("mask"),
        )
        for rule in policy.rules
    )
    fails_rule = F.col("failed").bitwiseAND(F.col("mask")) != 0
    is_only_failure = F.col("failed") == F.col("mask")
    return (
        counts_by_mask.select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(F.when(is_only_failure, F.col("docs")).otherwise(0)).alias(
                "regained_docs"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
        )
    )


def compare_policies(metrics_df: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count `docs` and `words` for each combination of `kept_before` and `kept_after`."""
    by_outcome = metrics_df.groupBy(
        before.keeps().alias("kept_before"), after.keeps().alias("kept_after")
    )
    return by_outcome.agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))


def _rules_bitmask(rules: Sequence[Rule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return sum(rule.mask for rule in rules)


def _evaluate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each packed `row` with an `entry` struct of its metrics and rule bitmasks."""
    stats_df = _compute_text_stats(docs)
    failure_bits = (
        F.when(F.expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules
    )
    entry = F.struct(
        *stats_df.drop("row").columns,
        F.lit(_rules_bitmask(rules)).cast("bigint").alias("checked_rules"),
        reduce(
            lambda mask, bit: mask.bitwiseOR(bit), failure_bits, F.lit(0).cast("bigint")
        ).alias("failed_rules"),
    )
    return stats_df.select("row", prevent_filter_pushdown(entry).alias("entry"))


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    text = null_to_empty("row.text")
    tokenized = docs.select(pack_row()).select(
        "row",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    with_ngrams = tokenized.select(
        "row",
        F.size("words").alias("n_words"),
        _total_length(F.col("words")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        (
            _total_length(F.col("lines")) - _total_length(F.array_distinct("lines"))
        ).alias("dup_line_chars"),
        _sorted_ngrams(F.col("words")).alias("phrases"),
    )
    with_repeats = with_ngrams.withColumn(
        "starts", _repeated_ngram_starts(F.col("phrases"))
    )
    metrics = {
        **{name: F.col(name) for name in with_ngrams.drop("row", "phrases").columns},
        "n_letters": F.col("word_chars")
        - F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_repeat_words": _count_covered_words(F.col("starts")),
    }
    metrics_array = F.array(
        F.struct(*(value.cast("bigint").alias(name) for name, value in metrics.items()))
    )
    return with_repeats.select("row", F.inline(metrics_array))


def _total_length(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _sorted_ngrams(words: Column) -> Column:
    """Return n-grams as structs of their words and start offset (fields 0, 1, ...), sorted to group duplicates."""
    num_ngrams = F.greatest(F.size(words) - (PHRASE_WORDS - 1), F.lit(0))
    shifted = [F.slice(words, offset + 1, num_ngrams) for offset in range(PHRASE_WORDS)]
    return F.sort_array(
        F.arrays_zip(*shifted, F.slice(F.sequence(F.lit(0), num_ngrams), 1, num_ngrams))
    )


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the start offsets of repeated n-grams in ascending order. The input must be sorted."""

    def ngrams_equal(a: Column, b: Column) -> Column:
        matches = (
            a[str(offset)].eqNullSafe(b[str(offset)])
            for offset in reversed(range(PHRASE_WORDS))
        )
        return reduce(lambda left, right: left & right, matches)

    repeated = F.filter(
        ngrams,
        lambda ngram, i: ngrams_equal(ngram, F.get(ngrams, i - 1))
        | ngrams_equal(ngram, F.get(ngrams, i + 1)),
    )
    return F.sort_array(F.transform(repeated, lambda ngram: ngram[str(PHRASE_WORDS)]))


def _count_covered_words(starts: Column) -> Column:
    """Count words covered by the n-grams at `starts`. Overlaps count once, and the last n-gram counts in full."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(PHRASE_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
