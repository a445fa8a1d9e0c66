"""Heuristic quality rules, applied as a short-circuit cascade ordered by cost and rejection rate.

All rules are row-level column expressions, so applying the cascade requires no shuffle.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farelake.functions.hashing import SEED
from farelake.llm.corpus import (
    nest_row,
    unnest_row,
    checkpoint_to_storage,
    text_or_empty,
)
from farelake.llm.expressions import WORD, let, total, words

REPEAT_WINDOW = 5

_MIN_COST_SECONDS = 0.005


class TextMetrics:
    """Column expressions for text metrics. Metrics in ``stored`` are read from existing columns."""

    def __init__(self, text: Column, words_col: Column, stored: Sequence[str] = ()):
        self.text = text
        self.words = words_col
        self.stored = stored

    def __getitem__(self, metric: str) -> Column:
        return (
            col(metric)
            if metric in self.stored
            else TEXT_METRICS[metric](self).cast("bigint")
        )

    def count(self, char_class: str) -> Column:
        """Count the code points that match a regex character class."""
        return length(regexp_replace(self.text, f"[^{char_class}]+", ""))

    def lines(self) -> Column:
        """Return the lines that contain at least one word."""
        return F.filter(split(self.text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_words(text: TextMetrics) -> Column:
    """Count the words covered by a window that occurs more than once in the text."""

    def count_covered_words(windows: Column) -> Column:
        indexed = transform(
            windows, lambda w, i: struct(w.alias("window"), i.alias("at"))
        )
        starts = sort_array(let(sort_array(indexed), keep_duplicates)["at"])
        return when(_count_duplicates(windows) == 0, 0).otherwise(
            let(starts, union_length)
        )

    def keep_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda entry, i: (entry.window == get(sorted_windows, i - 1).window)
            | (entry.window == get(sorted_windows, i + 1).window),
        )

    def union_length(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(starts, lambda pos, i: least(pos - get(starts, i - 1), width))
        )

    n_windows = size(text.words) - REPEAT_WINDOW + 1
    windows = transform(
        sequence(lit(1), n_windows),
        lambda pos: array_join(F.slice(text.words, pos, REPEAT_WINDOW), " "),
    )
    return when(n_windows > 1, let(windows, count_covered_words)).otherwise(0)


TEXT_METRICS: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda t: size(t.words),
    "word_chars": lambda t: length(array_join(t.words, "")),
    "n_symbols": lambda t: t.count("#*$%&|<>"),
    "n_capitals": lambda t: t.count(r"\p{Lu}"),
    "n_non_letters": lambda t: length(regexp_replace(t.text, r"[\p{L}\p{M}\s]+", "")),
    "n_lines": lambda t: size(t.lines()),
    "n_dup_lines": lambda t: _count_duplicates(t.lines()),
    "n_stutters": lambda t: size(
        F.filter(t.words, lambda w, i: w == get(t.words, i - 1))
    ),
    "n_repeat_words": _count_repeated_words,
}

Rules = Mapping[str, Callable[[TextMetrics], Column]]

# Each rule evaluates to true when the text should be rejected.
BASE_RULES: Rules = {
    "too_short": lambda t: t["n_words"] < 10,
    "repeated_windows": lambda t: 100 * t["n_repeat_words"] > 20 * t["n_words"],
}
RULES: Rules = {
    **BASE_RULES,
    "symbols": lambda t: 10 * t["n_symbols"] > t["n_words"],
    "shouting": lambda t: 2 * t["n_capitals"] > t["word_chars"],
    "few_letters": lambda t: 2 * t["n_non_letters"] > t["word_chars"],
    "word_length": lambda t: ~t["word_chars"].between(
        2 * t["n_words"], 15 * t["n_words"]
    ),
    "repeated_lines": lambda t: 2 * t["n_dup_lines"] > t["n_lines"],
    "stutter": lambda t: 3 * t["n_stutters"] > t["n_words"],
}


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its runtime on the sample, and its rejection rate among the rows that reach it."""

    rule: str
    seconds: float
    selectivity: float


def apply_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    report: Sequence[str] = (),
    cascade: Sequence[CascadeStep] | None = None,
) -> DataFrame:
    """Add the ``TEXT_METRICS`` in ``report``, ``rejected_by`` (the first failed rule) and ``kept``.

    Rules run in ``cascade`` order, which is planned here if not provided, and stop at the first
    failure. The planned order depends on measured timings, but only affects ``rejected_by``.

    Null text is treated as empty: its metrics are 0 and it is rejected as too short. Each row is
    evaluated independently, regardless of length. See the package docstring for how extra columns
    and empty tables are handled.
    """
    cascade = plan_cascade(docs, rules, report) if cascade is None else cascade
    metrics_df, metrics = _with_metrics(docs, report)
    failures = (when(rules[step.rule](metrics), step.rule) for step in cascade)
    evaluated_df = metrics_df.withColumn(
        "rejected_by", coalesce(*failures, lit(None).cast("string"))
    )
    output_cols = {name: col(name) for name in (*report, "rejected_by")}
    return unnest_row(evaluated_df, **output_cols, kept=isnull("rejected_by"))


def plan_cascade(
    docs: DataFrame,
    rules: Rules = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> list[CascadeStep]:
    """Order the rules by runtime and rejection rate, profiled on about ``sample_rows`` texts.

    Metrics in ``report`` are computed for every text anyway, so they are excluded from rule costs.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    metrics_df, metrics = _with_metrics(
        docs.select("text").sample(fraction, seed=SEED), report
    )
    sample_df = checkpoint_to_storage(metrics_df.repartition(1))
    failed_rules = array_compact(
        array(*(when(rule(metrics), name) for name, rule in rules.items()))
    )
    failure_counts = {
        frozenset(names): n
        for names, n in sample_df.groupBy(failed_rules).count().collect()
    }

    def time_condition(condition: Column) -> float:
        start_time = time.perf_counter()
        sample_df.select("*", condition).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    baseline_seconds = min(time_condition(lit(False)) for _ in range(2))
    costs = {
        name: time_condition(rule(metrics)) - baseline_seconds
        for name, rule in rules.items()
    }
    return order_rules(costs, failure_counts)


def order_rules(
    costs: Mapping[str, float], failure_counts: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Greedily order rules by the number of remaining texts they reject per unit of cost.

    ``failure_counts`` maps each set of failed rules to a text count, so overlaps are accounted for.
    """
    pending = {rule: max(cost, _MIN_COST_SECONDS) for rule, cost in costs.items()}
    cascade = []
    while pending:
        n_rejected = {
            rule: sum(n for failed, n in failure_counts.items() if rule in failed)
            for rule in pending
        }
        best = max(
            pending, key=lambda rule: (n_rejected[rule] / pending[rule], -pending[rule])
        )
        n_remaining = max(sum(failure_counts.values()), 1)
        cascade.append(
            CascadeStep(best, pending.pop(best), n_rejected[best] / n_remaining)
        )
        failure_counts = {
            failed: n for failed, n in failure_counts.items() if best not in failed
        }
    return cascade


def _with_metrics(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, TextMetrics]:
    text = text_or_empty("row.text")
    words_col = col("words")
    metric_cols = {name: TextMetrics(text, words_col)[name] for name in report}
    metrics_df = nest_row(docs, words=words(text_or_empty())).withColumns(metric_cols)
    return metrics_df, TextMetrics(text, words_col, report)
