"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Run it as ``python corpus_pipeline.py FOLDER OUTPUT``, or through ``spark-submit``. The input folder
contains the ``documents``, ``labels`` and ``benchmark`` tables.

Each stage takes a SparkSession, the previous stage's output and the input folder. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import bpe, decontamination, jobs, simhash
from opslake.llm.line_dedup import remove_repeated_chunks
from opslake.llm.rows import apply_preserving_columns
from opslake.session import build_session, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty."""
    labels_df = jobs.read_table(spark, sf_dir, "labels")

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return jobs.with_quality_scores(df, labels_df).filter("predicted = 1")

    return apply_preserving_columns(docs, ["score", "predicted"], filter_by_quality)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``.

    No rows are dropped. Documents left empty are treated as duplicates by the next stage.
    """
    deduped_df = apply_preserving_columns(
        docs, ["removed_lines", "removed_spans"], remove_repeated_chunks
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` flag per document.

    The flag is true if the tokens decode to the original text. Null text produces no tokens.
    """
    tokenizer = jobs.load_tokenizer()
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == original_bytes).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to a new directory under ``spark.checkpoint.dir`` and read back
    by the next stage, so losing an executor never recomputes an earlier stage.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="where the tables lie")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
