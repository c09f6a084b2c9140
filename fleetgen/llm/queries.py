"""Queries that run each corpus operator on Parquet tables with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
    zeroifnull,
)

from fleetgen.llm import (
    decontamination,
    language_id,
    lm_scoring,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_text,
    secret_scan,
    url_reputation,
)
from fleetgen.llm.batches import configure_arrow_batch_size
from fleetgen.llm.similarity import SimilarityConfig
from fleetgen.llm.spans import format_spans
from fleetgen.llm.url_reputation import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's credentials, and count the live ones and the widely copied examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    findings = col("findings")
    return secret_scan.scan_secrets(docs).select(
        "doc_id",
        *_span_summary(findings, ["assign", "access", "hex"]),
        _count_occurrences(findings.verdict, secret_scan.LIVE).alias("n_live"),
        _count_occurrences(findings.verdict, secret_scan.EXAMPLE).alias("n_examples"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(one_in=7)
    model = lm_scoring.fit_language_model(docs.filter(~held_out))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 400-byte substrings.

    Also counts passages of over 50 words shared with another document, regardless of their bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    n_shared_words = aggregate(
        "shared_passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return repeated_text.remove_repeated_substrings(docs, passage_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        size("shared_passages").cast("long").alias("n_shared_passages"),
        n_shared_words.alias("n_shared_words"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII found in each document."""
    docs_with_spans = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return docs_with_spans.select(
        "doc_id", *_span_summary(col("spans"), ["email", "ip", "card", "phone"])
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on 3/4 of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(one_in=4)
    models = language_id.fit_language_id_models(docs.filter(~held_out))
    return language_id.identify_language(docs, models).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matched item ids and similarity."""
    docs, benchmark_items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark_items).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
        zeroifnull("similarity").alias("similarity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions in a stream that mixes sources by tempered weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the URL rules or its host's junk and spam reputation."""
    pages = read_table(spark, data_dir, "pages")
    is_spam_or_junk = url_reputation.is_spam_or_junk_page(col("url"), col("html"))
    reputation = url_reputation.compute_host_reputation(pages, is_spam_or_junk)
    return url_reputation.classify_urls(pages, reputation, URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and whether it is kept."""
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _is_held_out(one_in: int) -> Column:
    """Flag a deterministic fraction of ids as a holdout set for evaluation on unseen text."""
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(2)


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _span_summary(spans: Column, kinds: list[str]) -> list[Column]:
    """Return columns for the count per base kind, a digest of the base spans, and all spans."""
    base_spans = F.filter(spans, lambda span: span.base)
    return [
        *(
            _count_occurrences(base_spans.kind, kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
