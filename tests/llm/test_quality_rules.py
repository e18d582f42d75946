"""Tests for quality rules: counts vs. SQL, sketches vs. exact quantiles, per-group thresholds."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
    table,
)
from tests.support import assert_same_rows, run_sql
from vicinal.llm import sketches
from vicinal.llm.jobs import quality_verdicts
from vicinal.llm.jobs_sql import QUALITY_COUNTS
from vicinal.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    Signal,
    evaluate_quality,
    filter_by_quality,
    measure,
)
from vicinal.llm.tables import read_documents

EXACT_QUANTILE_METHOD = "inverted_cdf"


def generate_noisy_text(seed: int) -> str:
    """Generate text that is deliberately corrupted with a pipe character between words."""
    return generate_text(100, seed).replace(" ", "| ")


def test_counts_match_hand_computed_values(spark):
    texts = [
        "a b c a b c d",
        "x x x x",
        "a b c",
        "é🙂 <#>\n \n \né🙂 <#>\né🙂 <#>\r",
        None,
    ]
    metrics_df = measure(documents(spark, enumerate(texts))).select(
        "row.id", *COUNT_COLUMNS
    )
    assert not uses_python_udf(metrics_df)
    assert collect_sorted_rows(metrics_df) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
        (3, 6, 15, 9, 1, 6),
        (4, 0, 0, 0, 0, 0),
    ]


def test_edge_case_counts_match_reference_sql(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    texts = docs.select("doc_id", "text").toArrow()
    expected = run_sql(QUALITY_COUNTS, str(tmp_path), documents=texts)
    assert_same_rows(evaluate_quality(docs).select(expected.column_names), expected)


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2000)]
    )
    grouped_rows = [(n % 7, x) for n, x in enumerate(values)]
    df = table(spark, [(0, None), *grouped_rows], "part int, x double")
    merged_df = sketches.merge(sketches.build_sketches(df, ["part"], "x"), [])
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    count, *estimates = sketches.quantiles(merged_df, [], probabilities).first()
    exact = np.quantile(
        values, list(probabilities.values()), method=EXACT_QUANTILE_METHOD
    )
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_are_computed_per_language_and_source(either):
    rows = [(n, generate_text(100, n), "en", "news") for n in range(300)]
    rows += [(1000 + n, generate_noisy_text(n), "wiki", None) for n in range(60)]
    accepted_rows = [
        *rows,
        (2000, generate_noisy_text(1), "wiki", "too small, so like its language"),
    ]
    rejected_rows = [
        (2001, generate_noisy_text(1), "en", "news"),
        (2002, generate_noisy_text(1), None, "too small, so like the corpus"),
        (0, generate_text(100, 0).upper(), "en", "news"),
        (None, generate_text(49, 0), "en", "news"),
        (None, None, None, None),
    ]
    accepted_rows += [accepted_rows[5], (None, generate_text(50, 0), "en", "news")]
    docs = documents(either, accepted_rows + rejected_rows)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(accepted_rows)


def test_thresholds_use_tail_quantile_when_iqr_is_zero(spark):
    # The symbols and duplicate lines are synthetic test data.
    def generate_text_with_symbols(seed: int, num_symbols: int) -> str:
        return generate_text(100, seed).replace(" ", "# ", num_symbols)

    words = list(dict.fromkeys(generate_text(200, 0).split()))[:41]
    lines = "\n".join([*words, *np.random.default_rng(0).choice(words, 59)])
    rows = [(n, generate_text(100, n), "en", "news") for n in range(300)]
    rows += [
        (1000 + n, generate_text_with_symbols(n, 0 if n % 10 else 10), "de", "forum")
        for n in range(300)
    ]
    rows += [
        (2000, generate_text_with_symbols(1, 15), "de", "forum"),
        (2001, generate_text_with_symbols(1, 2), "en", "news"),
        (2002, generate_text_with_symbols(1, 15), "en", "news"),
        (2003, lines, "en", "news"),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).where("NOT kept")
    expected = [(2002, ["symbols"]), (2003, ["duplicate_lines"])]
    assert collect_sorted_rows(rejected_df, "doc_id", "outliers") == expected


def reference_threshold_margins(
    metrics: pd.DataFrame, rules: QualityRules
) -> pd.Series:
    """Return each document's relative margin to its nearest threshold, using exact quantiles."""

    def compute_stats(
        rows: pd.DataFrame, signal: Signal, tail_probability: float
    ) -> tuple[float, float, float]:
        values = rows[signal.count] / rows[signal.per]
        quantile = partial(np.quantile, method=EXACT_QUANTILE_METHOD)
        q1, q3 = quantile(values, [0.25, 0.75])
        tolerance = rules.fence * max(
            q3 - q1, 0.5 / quantile(rows[signal.per], 0.5) ** 0.5
        )
        return q1, q3, quantile(values[values <= q3 + tolerance], tail_probability) - q3

    margins = []
    for (lang, _), group in metrics.groupby(["lang", "source"]):
        parent_group = metrics[metrics.lang == lang]
        parent_group = parent_group if len(parent_group) >= rules.min_group else metrics
        for signal in rules.signals:
            parent_stats = compute_stats(parent_group, signal, 0.99)
            q1, q3, tail_width = (
                parent_stats
                if len(group) < rules.min_group
                else compute_stats(group, signal, 0.95)
            )
            tolerance = (
                rules.fence * max(q3 - q1, tail_width / 2, parent_stats[2] / 2)
                + group[signal.per] ** -0.5
            )
            values = group[signal.count] / group[signal.per]
            margins.append(
                1
                - np.maximum(values - q3, signal.two_sided * (q1 - values)) / tolerance
            )
    return pd.concat(margins).groupby(level=0).min()


@pytest.mark.parametrize("fence", [0.5, 4.0])
def test_filter_decisions_match_exact_quantile_reference(spark, sample_tables, fence):
    docs = read_documents(spark, sample_tables)
    rules = QualityRules(fence=fence, min_group=20)
    metrics_df = (
        measure(docs).where("NOT base_failed").select("row.id", "*").drop("row")
    )
    margins = reference_threshold_margins(
        metrics_df.toArrow().to_pandas().set_index("id"), rules
    )
    kept_by_id = dict(
        collect_sorted_rows(evaluate_quality(docs, rules), "doc_id", "kept")
    )
    # Skip borderline documents: sketch error can only flip decisions close to a threshold.
    clear_margins = margins[margins.abs() > 0.25]
    assert len(clear_margins) > 0.8 * len(margins) and 0 < (
        clear_margins < 0
    ).sum() < len(clear_margins)
    assert {doc_id: kept_by_id[doc_id] for doc_id in clear_margins.index} == (
        clear_margins > 0
    ).to_dict()


def test_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0


def test_report_keeps_only_high_quality_documents(spark, sample_tables):
    report = quality_verdicts(spark, sample_tables).toArrow()
    expected = run_sql(QUALITY_COUNTS, sample_tables)
    assert_same_rows(report.select(expected.column_names), expected)
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_tables}/labels.parquet"), "doc_id", "quality"
        )
    )
    decisions = collect_sorted_rows(report, "doc_id", "base_failed", "kept")
    assert not any(kept for _, failed, kept in decisions if failed)
    is_correct = [
        kept == labels[doc_id]
        for doc_id, failed, kept in decisions
        if doc_id in labels and not failed
    ]
    assert np.mean(is_correct) > 0.99
