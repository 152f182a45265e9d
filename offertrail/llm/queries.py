"""Named corpus queries that run each operator with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, greatest, lit, octet_length, sha2, size

from offertrail.llm import (
    backoff,
    decontamination,
    jaccard,
    neighbours,
    quality,
    repeats,
    reputation,
    sharding,
    tokenizing,
    toxicity,
)
from offertrail.llm.learning import is_held_out
from offertrail.llm.reputation import ALLOW, BLOCK, Rule

# Static URL allowlist and blocklist for the crawl.
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram, allowing up to two word substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A page counts as bad if its id is labelled low quality or toxic."""
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    page_labels = labels.select(col("doc_id").alias("page_id"), is_bad.alias("bad"))
    url_labels = pages.select("page_id", "url").join(page_labels, "page_id")
    return reputation.classify_urls(pages, url_labels, URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out trigram score and perplexity."""
    return backoff.backoff_scores(read_table(spark, data_dir, "documents"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the encoding round-trips."""
    return tokenizing.encode(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality score and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, read_training_labels(spark, data_dir))
    return scores.withColumn("held_out", is_held_out())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    docs = read_table(spark, data_dir, "documents")
    checksummed_df = docs.select("doc_id", "text", crc32("text").alias("text_crc32"))
    return sharding.assign_shards(checksummed_df, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    deduplicated_df = repeats.repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.cluster_similar_documents(docs, shingle_words=3, threshold=0.9)


QUERIES = {
    query.__name__: query
    for query in (
        benchmark_contamination,
        url_verdicts,
        language_model_scores,
        piece_encodings,
        document_quality,
        document_shards,
        document_toxicity,
        embedding_neighbours,
        repeated_bytes,
        near_duplicate_groups,
    )
}
