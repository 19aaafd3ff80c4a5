from collections import Counter

from marketloom.llm import plain_sql, queries
from marketloom.llm.quality import (
    QUALITY_METRICS,
    QUALITY_RULES,
    TOO_SHORT,
    RuleCascade,
    QualityRule,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_same_rows, physical_plan, run_sql

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_sql(spark, tables):
    actual = queries.document_quality(spark, tables)
    assert_same_rows(actual, run_sql(plain_sql.DOCUMENT_QUALITY, tables))
    assert not any(
        operator in physical_plan(actual)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c y b c",
        "x\n\n \nx\n \nx\r\nx",
        generate_text(1, 100_000),
    ]
    actual = (
        RuleCascade([TOO_SHORT])
        .assess(documents(spark, enumerate(texts)), METRIC_COLUMNS)
        .collect()
    )
    assert {
        row.doc_id: tuple(row[name] for name in METRIC_COLUMNS) for row in actual
    } == {doc_id: reference_metrics(text) for doc_id, text in enumerate(texts)}


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    clean_text = generate_text(2, 120)
    cases = {
        None: clean_text,
        "too_short": generate_text(3, 49),
        "repeated_phrases": clean_text + "\n" + clean_text,
        "repeated_lines": " ".join(generate_text(4, 300).split()) + "\nmenu" * 9,
        "many_symbols": clean_text.replace(" ", "# "),
        "odd_word_length": " ".join(
            generate_text(seed, 9).replace(" ", "") for seed in range(60)
        ),
        "few_letters": " ".join(f"a{number}" for number in range(1_000, 1_100)),
        "shouting": clean_text.upper(),
    }
    actual = RuleCascade().assess(documents(spark, enumerate(cases.values()))).collect()
    assert [row.rejected_by for row in sorted(actual)] == list(cases)


def test_rejection_short_circuits_later_metrics(spark):
    metrics = QUALITY_METRICS | {"trap": "IF(n_words < 50, raise_error('reached'), 0)"}
    cascade = RuleCascade([TOO_SHORT, QualityRule("trapped", "trap > 0")], metrics)
    assert [
        row.doc_id
        for row in cascade.keep(
            documents(spark, [(1, "short"), (2, generate_text(1, 60))])
        ).collect()
    ] == [2]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    rules = [
        QualityRule("dear", "a"),
        QualityRule("cheap", "b"),
        QualityRule("shadowed", "c"),
        QualityRule("shares_a_measure", "NOT b"),
    ]
    outcome_frequencies = {
        (True, False, False, False): 0.5,
        (False, True, True, False): 0.2,
        (False, False, False, True): 0.01,
    }
    cascade = RuleCascade(rules, dict.fromkeys("abc", "true")).ordered(
        outcome_frequencies, {"a": 999, "b": 9, "c": 19}, [1, 1, 1, 1]
    )
    assert [rule.name for rule in cascade.rules] == [
        "cheap",
        "shares_a_measure",
        "dear",
        "shadowed",
    ]
    assert cascade.estimates["shares_a_measure"].nanoseconds == 1
    assert cascade.estimates["shadowed"].rejected_share == 0


def test_fit_estimates_cost_and_selectivity(spark):
    slow_rule = QualityRule(
        "slow",
        "aggregate(sequence(1, 200000), 0L, (total, n) -> total + length(text)) < 2000000",
    )
    docs = documents(spark, enumerate(["short", generate_text(1, 5)] * 5))
    cascade = RuleCascade(
        [
            QualityRule("idle", "false"),
            slow_rule,
            QualityRule("fast", "length(text) < 10"),
        ]
    ).fit(docs)
    assert cascade.rules[0].name == "fast"
    assert cascade.estimates["fast"].rejected_share == 0.5


def test_handles_column_name_collisions_duplicates_and_empty_input(spark):
    rows = [
        (None, generate_text(1, 60)),
        (1, generate_text(2, 60)),
        (1, generate_text(2, 60)),
        (2, None),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'mine' AS words", "7 AS rejected_by", "1 AS _row", "2 AS `a.b`"
    )
    assert_same_rows(RuleCascade().keep(docs), docs.filter("text IS NOT NULL"))
    assert RuleCascade(QUALITY_RULES[:1]).assess(docs).columns == [
        "doc_id",
        "text",
        "words",
        "_row",
        "a.b",
        "rejected_by",
    ]
    assert (
        RuleCascade(QUALITY_RULES[:1]).fit(docs.limit(0)).keep(docs.limit(0)).collect()
        == []
    )
