"""Document quality rules evaluated as a short-circuiting cascade in pure Spark SQL.

Each rule's cost and selectivity are estimated on a sample, and rules are ordered by rejections per unit cost. A metric
is computed only for documents that reach the first rule that needs it. Rule order affects runtime and which rule is
reported for a rejection, but never whether a document is kept.

A null text is treated as empty, so it has no words and is rejected. Texts of any length are processed in full, in
``n log n`` time. Rows are evaluated independently, so duplicates get the same result and empty input produces empty
output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from marketloom.functions.expressions import to_columns, literal, quoted
from marketloom.llm.frames import with_column_evaluated_once, unwrap_row, wrap_row
from marketloom.llm.words import WORD_PATTERN, split_words

_POSITION_SQL = "int(key & 2147483647)"
_NANO_TIME_SQL = "bigint(reflect('java.lang.System', 'nanoTime'))"

# SQL expressions that may reference ``text`` and other metrics.
QUALITY_METRICS = {
    "words": split_words("text"),
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(concat_ws('', words)))",
    "n_symbols": "bigint(regexp_count(text, '[#*$%&|<>]'))",
    "n_letters": r"bigint(length(regexp_replace(text, r'\P{L}+', '')))",
    "n_capitals": r"bigint(regexp_count(text, r'\p{Lu}'))",
    "worded_lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
    "n_lines": "bigint(size(worded_lines))",
    "n_dup_lines": "n_lines - size(array_distinct(worded_lines))",
    # Encode each word trigram as a long with its hash in the high bits and its position in the low 31 bits. These keys
    # are cheap to sort, and only trigrams that share a hash then need a string comparison.
    "window_keys": """transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 31) | i)""",
    "sorted_keys": "sort_array(window_keys)",
    "suspects": f"""sort_array(transform(
        filter(sorted_keys, (key, i) -> shiftright(key ^ get(sorted_keys, i - 1), 31) = 0L
                                     OR shiftright(key ^ get(sorted_keys, i + 1), 31) = 0L),
        key -> named_struct('phrase', concat_ws(' ', slice(words, {_POSITION_SQL} + 1, 3)), 'place', {_POSITION_SQL})))""",
    "n_repeat_words": """bigint(size(array_distinct(flatten(transform(
        filter(suspects, (it, i) -> it.phrase IN (get(suspects, i - 1).phrase, get(suspects, i + 1).phrase)),
        it -> array(it.place, it.place + 1, it.place + 2))))))""",
}


@dataclass(frozen=True)
class QualityRule:
    """A named SQL predicate over ``text`` and the metrics. Documents that match it are rejected."""

    name: str
    rejects: str


TOO_SHORT = QualityRule("too_short", "n_words < 50")
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", "100 * n_repeat_words > 50 * n_words"
)
QUALITY_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule("repeated_lines", "3 * n_dup_lines > 2 * n_lines"),
    QualityRule("many_symbols", "10 * n_symbols > n_words"),
    QualityRule(
        "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule("few_letters", "2 * n_letters < word_chars"),
    QualityRule("shouting", "5 * n_capitals > 3 * n_letters"),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's marginal effect at its cascade position: fraction of the sample rejected and time per document."""

    rejected_share: float
    nanoseconds: float

    @property
    def merit(self) -> tuple[float, float]:
        """Sort key: rejections per unit cost. Ties, such as rules that reject nothing, go to the cheaper rule."""
        return self.rejected_share / max(self.nanoseconds, 1.0), -self.nanoseconds


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order. ``fit`` finds an efficient order, which can be reused on similar data."""

    rules: Sequence[QualityRule] = QUALITY_RULES
    measures: Mapping[str, str] = field(default_factory=lambda: QUALITY_METRICS)
    text: str = "text"
    estimates: Mapping[str, RuleEstimate] = field(default_factory=dict)

    def fit(
        self, docs_df: DataFrame, sample_rows: int = 2_000, seed: int = 42
    ) -> RuleCascade:
        """Profile every rule on about ``sample_rows`` documents, timing each step on the executors, and reorder them."""
        sample_df = docs_df.sample(
            min(1.0, sample_rows / max(docs_df.count(), 1)), seed
        )
        steps = {
            name: self.measures[name]
            for name in self._needed(rule.rejects for rule in self.rules)
        }
        steps |= {
            f"_rule{i}": f"({rule.rejects}) IS TRUE"
            for i, rule in enumerate(self.rules)
        }
        timed_df = with_column_evaluated_once(
            self._texts(sample_df), "_clock0", _NANO_TIME_SQL
        )
        for i, (name, sql) in enumerate(steps.items(), 1):
            timed_df = with_column_evaluated_once(
                with_column_evaluated_once(timed_df, name, sql),
                f"_clock{i}",
                _NANO_TIME_SQL,
            )
        outcomes_sql = f"array({', '.join(f'_rule{i}' for i in range(len(self.rules)))}) AS _verdicts"
        duration_exprs = (
            f"sum(_clock{i + 1} - _clock{i}) AS {name}" for i, name in enumerate(steps)
        )
        groups = (
            timed_df.groupBy(*to_columns(outcomes_sql))
            .agg(*to_columns("count(*) AS _rows", *duration_exprs))
            .collect()
        )

        sample_size = max(sum(group["_rows"] for group in groups), 1)
        outcome_fractions = {
            tuple(group["_verdicts"]): group["_rows"] / sample_size for group in groups
        }
        step_costs = {
            name: sum(group[name] for group in groups) / sample_size for name in steps
        }
        return self.ordered(
            outcome_fractions,
            step_costs,
            [step_costs[f"_rule{i}"] for i in range(len(self.rules))],
        )

    def ordered(
        self,
        outcome_fractions: Mapping[tuple, float],
        step_costs: Mapping[str, float],
        rule_costs: Sequence[float],
    ) -> RuleCascade:
        """Order the rules, given the fraction of documents with each combination of outcomes and each step's cost.

        Greedily picks the rule that rejects the most remaining documents per unit cost. A rule's cost includes any
        metrics it needs that earlier rules have not already computed.
        """
        remaining_rules = dict(enumerate(self.rules))
        computed_metrics = set()
        ordered_rules = []
        estimates = {}
        while remaining_rules:
            candidates = {
                i: RuleEstimate(
                    sum(
                        fraction
                        for outcomes, fraction in outcome_fractions.items()
                        if outcomes[i]
                    ),
                    rule_costs[i]
                    + sum(
                        step_costs[name]
                        for name in self._needed([rule.rejects])
                        if name not in computed_metrics
                    ),
                )
                for i, rule in remaining_rules.items()
            }
            best_idx = max(candidates, key=lambda i: candidates[i].merit)
            ordered_rules.append(remaining_rules.pop(best_idx))
            estimates[ordered_rules[-1].name] = candidates[best_idx]
            computed_metrics.update(self._needed([ordered_rules[-1].rejects]))
            outcome_fractions = {
                outcomes: fraction
                for outcomes, fraction in outcome_fractions.items()
                if not outcomes[best_idx]
            }
        return RuleCascade(tuple(ordered_rules), self.measures, self.text, estimates)

    def assess(
        self, docs_df: DataFrame, report_metrics: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``report_metrics``, computed for every document, and ``rejected_by``, which is null if all rules pass.

        Existing columns with the same names are replaced; all other columns pass through.
        """
        return unwrap_row(
            self._judged(docs_df, report_metrics), *report_metrics, "rejected_by"
        )

    def keep(self, docs_df: DataFrame) -> DataFrame:
        """Return the documents that pass every rule, preserving the input schema."""
        return unwrap_row(self._judged(docs_df, ()).filter("rejected_by IS NULL"))

    def _judged(self, docs_df: DataFrame, report_metrics: Sequence[str]) -> DataFrame:
        df = self._texts(docs_df)
        rejected_by_sql = "string(NULL)"
        for name in self._needed(report_metrics):
            df = with_column_evaluated_once(df, name, self.measures[name])
        for i, rule in enumerate(self.rules):
            for name in self._needed([rule.rejects]):
                if name not in df.columns:
                    df = with_column_evaluated_once(
                        df,
                        name,
                        f"IF({rejected_by_sql} IS NULL, {self.measures[name]}, NULL)",
                    )
            df = with_column_evaluated_once(
                df,
                f"_rule{i}",
                f"coalesce({rejected_by_sql}, IF({rule.rejects}, {literal(rule.name)}, NULL))",
            )
            rejected_by_sql = f"_rule{i}"
        return df.selectExpr("*", f"{rejected_by_sql} AS rejected_by")

    def _texts(self, docs_df: DataFrame) -> DataFrame:
        return wrap_row(docs_df, text=f"coalesce({quoted(self.text)}, '')")

    def _needed(self, expressions: Iterable[str]) -> list[str]:
        """Return the metrics that the expressions depend on, directly or transitively, in topological order."""
        referenced = [
            name
            for sql in expressions
            for name in re.findall(r"\w+", sql)
            if name in self.measures
        ]
        return list(
            dict.fromkeys(
                metric
                for name in referenced
                for metric in [*self._needed([self.measures[name]]), name]
            )
        )
