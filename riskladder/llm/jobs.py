"""Jobs that run each corpus operator with production settings over a full table in a data directory.

When the real output would be as large as the corpus, a job reports its size and SHA-256 digest instead.
"""

import logging
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskladder.functions.sql import literal
from riskladder.llm import bpe
from riskladder.llm.batches import lengths_to_offsets
from riskladder.llm.corpus import (
    ascii_lower,
    read_corpus_table,
    read_labels,
    text_or_empty,
)
from riskladder.llm.embedding_dedup import find_similar_vectors
from riskladder.llm.exact_dedup import find_duplicates
from riskladder.llm.html_extraction import extract_main_text
from riskladder.llm.mixing import compute_mixing_rates
from riskladder.llm.pii import pseudonymize
from riskladder.llm.simhash import find_near_duplicates
from riskladder.llm.substring_dedup import remove_repeated_words
from riskladder.llm.subwords import (
    ClassifierSettings,
    SubwordClassifier,
    fit_classifier,
)
from riskladder.llm.suffix_dedup import remove_repeated_bytes
from riskladder.llm.toxicity import fit_toxicity, with_toxicity

log = logging.getLogger(__name__)

KEY_SETTING = "spark.riskladder.pseudonyms.secret"
TRIAL_KEY = "a public key, for trial runs only"

# Target token share of each domain in the mix. Low-quality text is its own domain, regardless of language.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, "low_quality": 0.05}
DOMAIN_CLASSIFIER = ClassifierSettings(
    max_examples=4000,
    max_subwords=2048,
    n_steps=500,
    learning_rate=0.02,
    balanced=False,
)

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"
_N_REMOVED = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every 200-byte substring that appears more than once in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_bytes(documents, length=200, keep_first=False).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED,
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word sequence that appears in an earlier document."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), length=13
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", _N_REMOVED, "sha2(text, 256) AS kept_sha256"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the one to keep in each group."""
    groups = find_duplicates(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(ascii_lower(text_or_empty()), 256)
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 3."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return round_trip_digests(
        read_corpus_table(spark, data_dir, "documents"), bpe.Vocabulary.load(ranks_path)
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_chars"
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII using the key in ``spark.riskladder.pseudonyms.secret``."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", KEY_SETTING
        )
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        key.encode(),
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_replaced", "pseudonyms"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are held out for evaluation."""
    scored = with_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
    )
    return scored.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that each domain reaches its target token share."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return compute_mixing_rates(
        documents, fit_domain_model(spark, data_dir), list(DOMAIN_WEIGHTS.values())
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_labels(spark, data_dir).filter(f"NOT {_IS_HELD_OUT}")
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def fit_domain_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train a classifier for the ``DOMAIN_WEIGHTS`` domains from the labelled documents' quality and language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    quality_labels = read_labels(spark, data_dir).select("doc_id", "quality")
    labelled = quality_labels.join(documents.select("doc_id", "lang"), "doc_id")
    domain = "CASE quality WHEN 0 THEN 'low_quality' WHEN 1 THEN lang END"
    label = f"array_position({literal(list(DOMAIN_WEIGHTS))}, {domain}) - 1 AS label"
    return fit_classifier(
        documents,
        labelled.selectExpr("doc_id", label),
        len(DOMAIN_WEIGHTS),
        DOMAIN_CLASSIFIER,
    )


def round_trip_digests(documents: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and digests of the token IDs and decoded bytes for each document."""
    encoded = bpe.encode(documents, vocabulary).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": _ids_digest(F.col("ids")),
        }
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def _ids_digest(ids: Column) -> Column:
    """Compute the SHA-256 of a list of token IDs encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return pa.array(
            [sha256(values[start:end]).hexdigest() for start, end in pairwise(offsets)],
            pa.string(),
        )

    return hash_ids(ids)
