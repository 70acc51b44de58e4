"""Jobs that run the corpus operators with production settings on a folder of tables.

The folder contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
Parquet tables. Each job takes a Spark session and the folder path, and reads its tables in full.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import bpe, decontamination, quality, simhash, top_k
from opslake.llm.context_tree import ContextTree
from opslake.llm.language_id import LanguageModel
from opslake.llm.license_scan import scan_licenses
from opslake.llm.line_dedup import remove_repeated_chunks
from opslake.llm.rows import row_key
from opslake.llm.unigram import UnigramModel
from opslake.llm.url_filter import ALLOW, BLOCK, filter_urls
from opslake.operators.frames import create_literal_df
from opslake.sources import files

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3

# Crawl policy: allow and block rules by host and path prefix.
URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)

# Blocklist of advertising, adult, gambling, pharmacy and spam sites, used when no rule matches.
BLOCKED_SITES = tuple(
    f"{name}.example.{tld}"
    for name in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input splits to use every core."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if files.has_too_few_splits(spark, f"{folder}/documents.parquet", parallelism):
        return docs.repartition(parallelism)
    return docs


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the one fold out of ``num_folds`` held out from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the documents with a quality model trained on 80% of the labels."""
    model = quality.fit(docs, labels.filter(~held_out(5)))
    return quality.score(docs, model, threshold=QUALITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the lines removed."""
    return remove_repeated_chunks(
        read_documents(spark, folder).select("doc_id", "text")
    )


def tokenize_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for verifying both directions."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        packed = (id_list.values.to_numpy().astype("<u4") for id_list in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    tokenizer = load_tokenizer(tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_documents(spark, folder), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group at Hamming distance 2."""
    return simhash.near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, radius=2
    )


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the context tree and a unigram baseline.

    Both models are trained on 90% of the documents. Duplicate rows produce a single result.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    train_docs = docs.filter(~held_out(10))
    docs = docs.withColumn("document", row_key("doc_id", "text"))
    unigram_model = UnigramModel.fit(train_docs)
    baseline = unigram_model.score(docs, id_column="document")
    return (
        ContextTree.fit(train_docs)
        .score(docs, id_column="document")
        .join(baseline.withColumnRenamed("log10_probability", "base_score"), "document")
        .withColumn("doc_id", F.col("document.id"))
        .select(
            "doc_id",
            held_out(10).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(unigram_model.total).cast("bigint").alias("train_tokens"),
            "base_score",
            F.col("log10_probability").alias("score"),
            "n_bytes",
            "bits_per_byte",
        )
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes trained on 80% of the documents."""
    docs = read_documents(spark, folder)
    predictions = LanguageModel.fit(docs.filter(~held_out(5))).predict(docs)
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict under the crawl policy and the site blocklist."""
    rules = create_literal_df(
        spark, "verdict string, host string, path string", URL_RULES
    )
    blocklist = create_literal_df(
        spark, "host string", [{"host": host} for host in BLOCKED_SITES]
    )
    verdicts = filter_urls(read_table(spark, folder, "pages"), rules, blocklist)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or reparameterised."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(read_documents(spark, folder), benchmark)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document declares and the sentences that declare them."""
    scanned = scan_licenses(read_documents(spark, folder))
    return scanned.select("doc_id", "licenses", "category", "sentence_ids")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matches for every 20th embedding, after quantising to steps of 1/64."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.withColumn("embedding", top_k.quantize(F.col("embedding"), 64))
    return top_k.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    scored = with_quality_scores(
        read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")
