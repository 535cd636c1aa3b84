"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). Each combination of candidate cutoffs
defines a null hypothesis, fixed before any label is seen: its false rejection rate in this stratum
exceeds the limit. Hypotheses are tested on labelled holdout documents with an exact binomial test
and a Bonferroni correction over all combinations and strata. Any combination whose null hypothesis
is rejected is certified for use.

Only built-in Spark expressions are used; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorbook.llm.groups import salted_left_join
from tenorbook.llm.tasks import select_documents
from tenorbook.llm.words import NON_SPACE
from tenorbook.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if ``measure``, a SQL expression over the signals, exceeds the cutoff."""

    name: str
    measure: str
    candidates: tuple[float, ...]

    @property
    def cutoff(self) -> str:
        return f"max_{self.name}"

    @property
    def options(self) -> Column:
        """Candidate cutoffs in ascending order, followed by infinity, which disables the rule."""
        return F.lit([*map(float, sorted(self.candidates)), math.inf])

    @property
    def value(self) -> Column:
        return F.coalesce(F.expr(self.measure), F.lit(0.0))


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", (0.05, 0.1, 0.3)),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (8, 10, 14)),
    QualityRule("dup_line_share", "try_divide(n_dup_lines, n_lines)", (0.15, 0.3, 0.5)),
    QualityRule("repeat_share", "try_divide(n_repeat_words, n_words)", (0.2, 0.3, 0.4)),
)


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """A maximum false rejection rate, and the confidence that no stratum exceeds it."""

    false_rejection: float = 0.05
    confidence: float = 0.9


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute signals, calibrate cutoffs and apply them. See each step for its output columns."""
    signals = materialize(compute_quality_signals(docs, stratum))
    return apply_cutoffs(
        signals, calibrate_cutoffs(signals, labels, guarantee, rules), rules
    )


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts below and ``base_failed`` for each input row.

    * ``n_words``: words split on ASCII whitespace; ``word_chars``: the code points in them.
    * ``n_symbols``: characters that are typical of markup and menus.
    * ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.

    A document fails the base rules if it is too short or too repetitive. A null text or stratum is
    treated as ``""``.
    """
    filled_docs = select_documents(
        docs, F.col(stratum).cast("string").alias("stratum")
    ).fillna("")
    tokenized = filled_docs.select(
        "doc_id",
        "stratum",
        F.regexp_extract_all("text", F.lit(f"{NON_SPACE}+"), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NON_SPACE)).alias(
            "lines"
        ),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    tokenized = tokenized.withColumn("triples", _sorted_trigrams(F.col("words")))
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("triples")),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    )

    def build_trigram(gram: Column, position: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", gram.a, gram.b, gram.c).alias("run"), position.alias("at")
        )

    return F.sort_array(F.transform(F.arrays_zip(*shifted), build_trigram))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def get_duplicate_positions(current: Column, following: Column) -> Column:
        positions = (
            trigram.at + offset
            for trigram in (current, following)
            for offset in range(3)
        )
        return F.when(current.run == following.run, F.array(*positions))

    duplicate_positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_duplicate_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(duplicate_positions))))


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Calibrate each stratum's cutoffs on ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    The guarantee covers documents that pass the base rules, and assumes the labelled ones are a
    random sample of their stratum. Selects the certified combination that misclassifies the fewest
    labelled documents, breaking ties in favour of the most lenient.

    Returns one row per stratum with enough good labels to certify a combination: ``stratum``, a
    ``max_<rule>`` for each rule, ``n_good``, ``good_rejected``, ``bad_rejected`` and the
    Clopper-Pearson ``false_rejection_bound``. Null labels are ignored. Documents and labels are
    deduplicated by ``doc_id``, and a document counts as good if any of its labels is good.
    """
    cutoff_cols = [rule.cutoff for rule in rules]
    histogram = materialize(_build_holdout_histogram(signals, labels, rules))
    strata = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    n_hypotheses = max(strata.count(), 1) * math.prod(
        len(rule.candidates) + 1 for rule in rules
    )
    alpha = (1 - guarantee.confidence) / n_hypotheses
    max_rate = F.lit(guarantee.false_rejection)

    n_good = F.col("n_good")
    critical_value = _bisect(
        n_good,
        lambda n_errors: binomial_cdf(F.floor(n_errors), n_good, max_rate) > alpha,
    )
    error_limits = materialize(strata.withColumn("too_many", F.round(critical_value)))
    rejection_counts = _count_rejections(histogram, rules).join(error_limits, "stratum")
    certified = rejection_counts.filter("good_rejected < too_many")

    ranking_key = F.struct(
        F.expr("bad_rejected - good_rejected"), -F.col("good_rejected"), *cutoff_cols
    )
    candidate = F.struct(*cutoff_cols, "n_good", "good_rejected", "bad_rejected")
    best_cutoffs = certified.groupBy("stratum").agg(
        F.max_by(candidate, ranking_key).alias("choice")
    )
    n_errors = F.col("good_rejected")
    upper_bound = _bisect(
        max_rate, lambda rate: binomial_cdf(n_errors, n_good, rate) <= alpha
    )
    return best_cutoffs.select("stratum", "choice.*").withColumn(
        "false_rejection_bound", upper_bound
    )


def _build_holdout_histogram(
    signals: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count labelled documents by stratum and the strictest cutoff they pass for each rule."""
    labels_by_doc = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        F.max(F.col("quality").cast("int") == 1).alias("is_good")
    )

    def find_strictest_cutoff(rule: QualityRule) -> Column:
        return F.array_min(F.filter(rule.options, lambda cutoff: rule.value <= cutoff))

    bucket = F.struct(
        "stratum", *(find_strictest_cutoff(rule).alias(rule.name) for rule in rules)
    )
    holdout = signals.filter("NOT base_failed").join(doc_labels, "doc_id")
    deduplicated = holdout.groupBy("doc_id", "is_good").agg(F.max(bucket).alias("cell"))
    return (
        deduplicated.select("cell.*", "is_good")
        .groupBy("stratum", *(rule.name for rule in rules))
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )


def _count_rejections(histogram: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count the good and bad holdout documents rejected by each combination of cutoffs."""
    for rule in rules:
        histogram = histogram.withColumn(rule.cutoff, F.explode(rule.options))
    is_rejected = reduce(
        or_, (F.col(rule.name) > F.col(rule.cutoff) for rule in rules)
    ).cast("int")
    totals = (
        F.sum(is_rejected * F.col(label)).alias(f"{label}_rejected")
        for label in ("good", "bad")
    )
    return histogram.groupBy("stratum", *(rule.cutoff for rule in rules)).agg(*totals)


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the exact binomial probability P(X <= ``successes``), for a rate between 0 and 1.

    Terms are computed in log space to avoid underflow when there are many trials.
    """

    def add_term(acc: Column, k: Column) -> Column:
        ratio = (trials - k) / (k + 1) * rate / (1 - rate)
        total = acc.total + F.exp(acc.log_term)
        log_term = acc.log_term + F.log(ratio)
        return F.struct(total.alias("total"), log_term.alias("log_term"))

    initial = F.struct(
        F.lit(0.0).alias("total"), (trials * F.log1p(-rate)).alias("log_term")
    )
    return F.aggregate(F.sequence(F.lit(0), successes), initial, add_term).total


def _bisect(upper: Column, predicate: Callable[[Column], Column]) -> Column:
    """Bisect [0, ``upper``] for the point where ``predicate`` turns true, converging from above."""

    def halve(bounds: Column, _: Column) -> Column:
        mid = (bounds[0] + bounds[1]) / 2
        return F.when(predicate(mid), F.array(bounds[0], mid)).otherwise(
            F.array(mid, bounds[1])
        )

    initial_bounds = F.array(F.lit(0.0), upper.cast("double"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), initial_bounds, halve)[1]


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``kept``, ``failed_rules`` and the stratum's ``false_rejection_bound``.

    A value equal to its cutoff passes. In a stratum without cutoffs only the base rules apply, and
    the bound is null.
    """
    failures = (F.when(rule.value > F.col(rule.cutoff), rule.name) for rule in rules)
    with_cutoffs = salted_left_join(signals, cutoffs, "stratum", "doc_id")
    with_cutoffs = with_cutoffs.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    )
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return with_cutoffs.select(
        *signals.columns,
        passes_rules.alias("kept"),
        "failed_rules",
        "false_rejection_bound",
    )
