"""Tests for quality signals against a Python reference, and for the calibration guarantee."""

from __future__ import annotations

import math
import re
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tenorbook.llm.quality import (
    FalseRejectionGuarantee,
    QualityRule,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    filter_by_quality,
    compute_quality_signals,
)
from tenorbook.sources.frames import create_local_df
from tests.compare import collect_by_key
from tests.llm import plain
from tests.llm.corpora import (
    add_clashing_columns_and_null_id,
    create_docs_df,
    generate_long_texts,
    generate_repetitive_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"
SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NOISE_RULES = [QualityRule("noise", "x", tuple(n / 20 for n in range(1, 20)))]


def exact_binomial_cdf(successes: int, trials: int, rate: float) -> float:
    rate, counts = Fraction(rate).limit_denominator(10**12), range(successes + 1)
    return float(
        sum(math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n) for n in counts)
    )


def make_holdout(spark, rows: list[tuple]) -> tuple:
    """Build the signals and labels DataFrames from (stratum, noise, label) rows."""
    signals = [
        (doc_id, stratum, x, False) for doc_id, (stratum, x, _) in enumerate(rows)
    ]
    return (
        create_local_df(
            spark, signals, "doc_id long, stratum string, x double, base_failed boolean"
        ),
        create_local_df(
            spark, [(doc_id, row[2]) for doc_id, row in enumerate(rows)], LABELS_SCHEMA
        ),
    )


def test_signals_match_reference(spark):
    vocab = [f"w{n}" for n in range(50)]
    boundary_cases = [vocab, vocab[1:], vocab + vocab[:16], vocab + vocab[:17]]
    texts = [
        *map(" ".join, boundary_cases),
        "a|b <c> #\n \n \na\r\na\na\n\na",
        "a a a",
        "a a a a",
    ]
    docs = generate_repetitive_corpus() + list(
        enumerate([*texts, generate_long_texts()[0][1]], 2000)
    )
    signals_df = compute_quality_signals(
        add_clashing_columns_and_null_id(create_docs_df(spark, docs + docs[:1])),
        stratum="kept",
    )
    expected = [(doc_id, *plain.signals(text)) for doc_id, text in docs + docs[:1]]
    assert sorted(signals_df.select("doc_id", *SIGNAL_COLUMNS).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("successes", "trials", "rate"), [(0, 9, 0.05), (7, 7, 0.3), (900, 2000, 0.5)]
)
def test_binomial_cdf_matches_exact_value(spark, successes, trials, rate):
    (actual,) = (
        spark.range(1)
        .select(binomial_cdf(*map(F.lit, (successes, trials, rate))))
        .first()
    )
    assert actual == pytest.approx(
        exact_binomial_cdf(successes, trials, rate), rel=1e-9
    )


def test_selects_strictest_cutoffs_under_bonferroni_correction(spark):
    rng = Random(1)
    sizes = {"large": 3000, "medium": 500, "tiny": 20}
    rows = [
        (name, rng.random() ** 3, 1)
        for name, size in sizes.items()
        for _ in range(size)
    ]
    rows += [
        (name, rng.random() ** 0.3, 0)
        for name, size in sizes.items()
        for _ in range(size)
    ]
    cutoffs_df = calibrate_cutoffs(
        *make_holdout(spark, rows), FalseRejectionGuarantee(0.1, 0.95), NOISE_RULES
    )
    cutoffs = collect_by_key(
        cutoffs_df, "stratum", "max_noise", "good_rejected", "false_rejection_bound"
    )

    alpha = 0.05 / (len(sizes) * 20)
    assert cutoffs.keys() == {"large", "medium"}
    for name, (cutoff, errors, bound) in cutoffs.items():
        good_doc_noise = [
            x for stratum, x, label in rows if (stratum, label) == (name, 1)
        ]
        stricter_errors = sum(x > cutoff - 0.05 for x in good_doc_noise)
        assert errors == sum(x > cutoff for x in good_doc_noise)
        assert (
            exact_binomial_cdf(errors, len(good_doc_noise), 0.1)
            <= alpha
            < exact_binomial_cdf(stricter_errors, len(good_doc_noise), 0.1)
        )
        assert bound <= 0.1
    _, errors, bound = cutoffs["medium"]
    assert exact_binomial_cdf(errors, 500, bound) == pytest.approx(alpha, rel=1e-5)


def test_false_rejection_guarantee_holds_in_every_stratum(spark):
    rng = Random(2)
    rows = [(f"s{n % 40}", rng.random(), int(n // 40 % 3 == 0)) for n in range(36_000)]
    cutoffs = calibrate_cutoffs(
        *make_holdout(spark, rows), FalseRejectionGuarantee(0.2, 0.9), NOISE_RULES
    ).collect()
    # Noise is uniform on [0, 1), so the true false rejection rate is 1 - cutoff.
    assert len(cutoffs) == 40 and all(0 < 1 - row.max_noise <= 0.2 for row in cutoffs)


def test_calibration_requires_minimum_sample_size_excluding_duplicates(spark):
    min_labels = math.ceil(math.log(0.1 / 40) / math.log(0.95))
    rows = [("a", 0.5, 1)] * min_labels + [("b", 0.5, 1)] * (min_labels - 1)
    rows += [("a", 0.55, 0), ("b", 0.55, 0), ("b", 0.5, None)]
    signals_df, labels_df = make_holdout(spark, rows)
    cutoffs_df = calibrate_cutoffs(
        signals_df.union(signals_df), labels_df.union(labels_df), rules=NOISE_RULES
    )
    result = apply_cutoffs(signals_df, cutoffs_df, NOISE_RULES)
    assert collect_by_key(cutoffs_df, "stratum", "max_noise") == {"a": 0.5}
    rejected = collect_by_key(result.where("NOT kept"), "stratum", "x", "failed_rules")
    assert rejected == {"a": (0.55, ["noise"])}


def test_rejects_low_quality_docs_without_python_udfs(spark, capsys):
    clean_text = " ".join(f"w{n}" for n in range(60))
    docs = [
        (n, clean_text.replace(" ", " | ") if n % 10 == 0 else clean_text)
        for n in range(300)
    ]
    docs_df = create_docs_df(spark, [*docs, (300, None)]).withColumn(
        "lang", F.lit(None)
    )
    labels_df = create_local_df(
        spark, [(n, int(n % 10 > 0)) for n in range(250)], LABELS_SCHEMA
    )
    result = filter_by_quality(
        add_clashing_columns_and_null_id(docs_df),
        add_clashing_columns_and_null_id(labels_df),
    )
    assert collect_by_key(result, "doc_id", "kept") == {
        n: n % 10 > 0 for n in range(301)
    }

    for df in (compute_quality_signals(docs_df), result):
        df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_empty_docs_or_labels(spark):
    docs_df = create_docs_df(spark, [(1, " ".join(map(str, range(50))))]).withColumn(
        "lang", F.lit("en")
    )
    labels_df = create_local_df(spark, [(1, 0)], LABELS_SCHEMA)
    assert filter_by_quality(docs_df, labels_df.limit(0)).first().kept
    assert filter_by_quality(docs_df, labels_df).first().false_rejection_bound is None
    assert filter_by_quality(docs_df.limit(0), labels_df).collect() == []
