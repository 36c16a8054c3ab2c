"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from parcelworks.llm import jobs
from parcelworks.llm.jaccard import drop_near_duplicates
from parcelworks.llm.repeats import drop_repeated_passages
from parcelworks.session import get_session
from parcelworks.sources.parquet import read_table
from parcelworks.sources.scratch import get_path_or_scratch
from parcelworks.sources.stored import keep_result


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Null and empty texts are treated as non-toxic, and duplicate rows get the same result.
    If there are no labels, all documents are kept.
    """
    return docs.filter(
        jobs.train_and_score_toxicity(docs, sf_dir) < jobs.TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest id. Null and blank texts are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of at least 200 bytes and recompute ``n_chars``.

    Documents that become empty are dropped. Texts that were already null or empty are kept, and
    null texts retain their original ``n_chars``.
    """
    deduplicated_df = drop_repeated_passages(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. All rows are included; null text is treated as empty."""
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    If ``output_dir`` is set, outputs are persisted there by stage name, and an interrupted run
    resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = get_path_or_scratch(spark, output_dir)
    for stage_name, stage_fn in STAGES:
        docs = keep_result(
            spark, checkpoint_dir, stage_name, stage_fn, spark, docs, sf_dir
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for each stage's result")
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.source_dir, options.output_dir)
