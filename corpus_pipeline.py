"""Build a training text stream from a directory with ``documents`` and ``benchmark`` tables.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the previous stage's output, and the data directory. Results are
materialized as Parquet in the shared directory, so executor loss does not recompute earlier stages.
Every stage except the last preserves its input columns, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgen.llm.batches import configure_arrow_batch_size
from fleetgen.llm.decontamination import drop_contaminated
from fleetgen.llm.language_id import drop_rejected, fit_language_id_models
from fleetgen.llm.mixing import mix_sources
from fleetgen.llm.near_duplicates import drop_near_duplicates
from fleetgen.llm.queries import read_table
from fleetgen.llm.secret_scan import mask_secrets
from fleetgen.llm.tables import materialize_steps
from fleetgen.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language ID models on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are dropped. Unlabelled documents are classified as usual.
    """
    configure_arrow_batch_size(spark)
    return drop_rejected(docs, fit_language_id_models(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, except widely copied examples. Keeps all rows; null texts remain null."""
    configure_arrow_batch_size(spark)
    return mask_secrets(docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all documents by temperature-scaled source weight. Null counts as a source."""
    return mix_sources(docs).orderBy("position")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("source_mix", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, deleting each stage's tables once the next is written."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed stream")
    args = parser.parse_args()
    run(build_session(), args.data).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
