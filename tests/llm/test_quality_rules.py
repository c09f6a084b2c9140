"""Tests for text quality rules and their metrics."""

import random

from fleetgen.llm.quality_rules import RULES, Rule, apply_quality_rules
from tests.llm import plain
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)


def get_failed_rules(spark, texts: list, rules=RULES) -> list[list[str]]:
    return [
        row.failed_rules
        for row in collect_sorted_by_id(
            apply_quality_rules(documents(spark, texts), rules)
        )
    ]


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "é#",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\u00a0",
        "😀 ",
        "<",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    expected = [plain.compute_base_metrics(text) for text in texts]
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected
    assert (
        0 < sum(metrics["n_repeat_words"] > 0 for metrics in expected) < len(expected)
    )


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    generator = TextGenerator()
    lines = [generator.text(12) for _ in range(8)]
    failing_text_by_rule = {
        "length": generator.text(9),
        "repeated_words": " ".join([generator.text(20)] * 2),
        "word_length": " ".join(word * 4 for word in generator.words(30)),
        "symbols": " | ".join(generator.words(30)),
        "capitals": generator.text(60).upper(),
        "stop_words": " ".join(f"item{n}" for n in range(60)),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    assert list(failing_text_by_rule) == [rule.name for rule in RULES]
    assert get_failed_rules(spark, list(failing_text_by_rule.values())) == [
        [name] for name in failing_text_by_rule
    ]


def test_prose_passes_across_lengths_and_supported_languages(spark):
    texts = [
        TextGenerator(n).text(n, lang)
        for n in (10, 50, 5000)
        for lang in ("en", "de", "fr")
    ]
    assert get_failed_rules(spark, texts) == [[]] * 9


def test_ratio_bounds_are_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", at_least=0.1, at_most=0.3)]
    texts = ["#" * n + "a b c d e f g h i j" for n in range(5)]
    assert get_failed_rules(spark, texts, rules) == [
        ["symbols"],
        [],
        [],
        [],
        ["symbols"],
    ]
    assert get_failed_rules(spark, texts, []) == [[]] * 5


def test_plan_is_single_pass_without_python_udfs_or_shuffle(spark, sample_data, capsys):
    docs_df = spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    apply_quality_rules(docs_df).filter("kept AND n_words > 20").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("FileScan") == plan.count("[#*$%&|<>]") == 1


def test_preserves_edge_case_rows_and_extra_columns(spark):
    texts = [None, "", "la " * 300_000, "x", "x", " \n "]
    ids = [0, 1, 2, 3, 3, None]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            with_extra_columns(documents(spark, texts, ids), "kept record words")
        )
    )
    assert [(row.n_words, row.n_repeat_words) for row in rows] == [
        *((0, 0), (0, 0), (300_000, 300_000), (1, 0), (1, 0), (0, 0)),
    ]
    assert {(row.kept, row.record, row.words) for row in rows} == {
        (False, "mine", "mine")
    }


def test_empty_input_returns_no_rows(spark):
    assert get_failed_rules(spark, []) == []
