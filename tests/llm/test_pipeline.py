"""Tests for each stage of the corpus pipeline. The credential is synthetic."""

import hashlib

import corpus_pipeline
from fleetgen.llm.tables import materialize
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    documents,
    make_df,
    with_extra_columns,
)
from tests.test_scaling import failing_once

BENCHMARK_ITEM = TextGenerator(99).text(30)
FAKE_SECRET = hashlib.sha1(b"made up").hexdigest()


def write_input_data(spark, tmp_path, docs_df) -> str:
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_output_with_task_retries(spark, tmp_path):
    generator, langs = TextGenerator(), ["en", "de", "fr"] * 100
    rows = [
        (n, generator.text(60, lang), lang, f"s{n % 4}") for n, lang in enumerate(langs)
    ]
    rows += [
        (300, None, "en", "s0"),
        (301, "", None, None),
        (302, "совсем другой язык", None, "s0"),
        rows[0],
        (303, f"{rows[1][1]} und", "de", "s1"),
        (304, f"{generator.text(40)} {BENCHMARK_ITEM.upper()}", "en", "s2"),
        (305, f"{generator.text(80)} token = {FAKE_SECRET}", "en", "s3"),
        (None, generator.text(30_000), None, None),
    ]
    ids, texts, langs, sources = zip(*rows, strict=True)
    docs_df = with_extra_columns(
        documents(spark, texts, ids, langs, sources), "score doc findings slot"
    )
    input_dir = write_input_data(spark, tmp_path, docs_df)

    retained_ids = [*range(300), 305, None]
    expected_ids_by_stage = [
        [0, *range(300), 303, 304, 305, None],
        [*range(300), 304, 305, None],
        retained_ids,
        retained_ids,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        result_df = materialize(
            stage(spark, failing_once(docs_df.coalesce(2)), input_dir)
        )
        assert (
            result_df.dtypes == docs_df.dtypes
            and [row.doc_id for row in collect_sorted_by_id(result_df)] == expected
        )
        docs_df = result_df
    cleaned_texts = {row.doc_id: row.text for row in docs_df.collect()}
    assert cleaned_texts == {
        n: text.replace(FAKE_SECRET, "[SECRET]")
        for n, text, *_ in rows
        if n in retained_ids
    }

    _, mix_stage = corpus_pipeline.STAGES[-1]
    chunks = mix_stage(spark, docs_df, input_dir).collect()
    assert [chunk.position for chunk in chunks] == sorted(
        {chunk.position for chunk in chunks}
    )
    reconstructed_texts = dict.fromkeys(retained_ids, "")
    for chunk in chunks:
        reconstructed_texts[chunk.doc_id] += chunk.text * (chunk.epoch == 0)
    assert reconstructed_texts == cleaned_texts


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_data(spark, tmp_path, documents(spark, []))
    ).isEmpty()
