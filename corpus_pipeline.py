"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the output of the previous stage, and the corpus table directory.
All stages except the last preserve their input columns, regardless of column names. Null text is
treated as empty, long text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vaultmart.llm import queries
from vaultmart.llm.decontamination import drop_contaminated
from vaultmart.llm.jaccard_join import drop_near_duplicates
from vaultmart.llm.pii import bootstrap_tagger, redact_personal_data
from vaultmart.llm.toxicity import drop_toxic
from vaultmart.session import scratch_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Each row is scored on its text, even if its id is null or duplicated."""
    return drop_toxic(
        docs,
        queries.train_toxicity_model(spark, docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and one copy of each duplicated row.

    Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark, regardless of id."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars` if present. All rows are kept and null text stays null."""
    redacted_df = redact_personal_data(docs, bootstrap_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids`, `round_trip` and `n_tokens` for every row, regardless of id."""
    return queries.encode_and_count(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared scratch folder."""
    folder = scratch_folder(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet((folder / name).path)
        docs = spark.read.schema(result.schema).parquet((folder / name).path)
    return docs
