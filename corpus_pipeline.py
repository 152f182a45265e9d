"""Preprocess raw documents into token ids: filter toxicity, deduplicate and decontaminate.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
schema. Empty input produces empty output, and extra columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession

from offertrail.llm import decontamination, jaccard, repeats, tokenizing, toxicity
from offertrail.llm.queries import read_table, read_training_labels
from offertrail.scale.workspace import materialize_and_free_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as toxic. Null and empty texts are kept.

    The model is trained on the stored documents, since those are the texts the labels refer to.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(training_docs, read_training_labels(spark, sf_dir))
    return toxicity.remove_toxic_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts with no words are kept."""
    return jaccard.deduplicate_by_similarity(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Drop only the rows this empties."""
    return repeats.remove_repeated_passages(docs, min_bytes=50)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with a round-trip decode check. Null and empty texts have no tokens."""
    return tokenizing.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
