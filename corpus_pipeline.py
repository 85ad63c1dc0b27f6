"""Pipeline that cleans, deduplicates, resamples and tokenizes raw documents into a training corpus.

Each stage takes a Spark session, the previous stage's output, and the data directory containing labelled
training data for its model. All stages except the last return rows from their input with the same schema.
"""

from pyspark.sql import DataFrame, SparkSession

from riskladder.llm import jobs
from riskladder.llm.bpe import Vocabulary
from riskladder.llm.corpus import read_corpus_table
from riskladder.llm.exact_dedup import drop_exact_duplicates
from riskladder.llm.mixing import resample_documents
from riskladder.llm.simhash import drop_near_duplicates
from riskladder.llm.toxicity import drop_toxic
from riskladder.sources.storage import resolve_output_dir


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher."""
    return drop_toxic(docs, jobs.fit_toxicity_model(spark, data_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates (SimHash Hamming distance <= 3), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def domain_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each domain's target share of tokens."""
    return resample_documents(
        docs, jobs.fit_domain_model(spark, data_dir), list(jobs.DOMAIN_WEIGHTS.values())
    )


def bpe_round_trip(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode and decode every document to verify that tokenization is lossless."""
    return jobs.round_trip_digests(docs, Vocabulary.load())


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("domain_mix", domain_mix),
    ("bpe_round_trip", bpe_round_trip),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to Parquet and reading it back for the next.

    Fails if ``output_dir`` contains output from a previous run; existing results are never overwritten.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
