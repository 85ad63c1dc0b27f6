"""Test the corpus jobs and pipeline against the sample tables."""

import html
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from riskladder.llm import bpe, jobs, jobs_sql
from riskladder.llm.pii import passes_luhn
from riskladder.session import temporary_settings
from tests.helpers import assert_same_table
from tests.llm.helpers import (
    make_partitioned_df,
    sort_rows,
    odd_corpus,
    reference_simhash,
    reference_duplicate_groups,
)


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def compute_token_digests(rows):
    ranks = bpe.Vocabulary.load().ranks
    encoder = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in rows:
        text = row["text"] or ""
        ids = encoder.encode_ordinary(text)
        digests = (
            sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        yield row["doc_id"], len(ids), *digests


@pytest.mark.parametrize(
    "job, sql, folder",
    [
        (jobs.exact_dedup, jobs_sql.EXACT_DEDUP_SQL, "data_dir"),
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP_SQL, "data_dir"),
        (jobs.suffix_array_dedup, jobs_sql.SUFFIX_DEDUP_SQL, "tiny_dir"),
    ],
    ids=["exact", "substring", "suffix array"],
    indirect=["folder"],
)
def test_job_matches_reference_sql(spark, job, sql, folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
    )
    assert_same_table(job(spark, folder).toArrow(), pa.table(connection.sql(sql)))


def test_fingerprints_are_reported_unsigned(spark, tiny_dir):
    groups = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")
    )
    expected = [
        (doc_id, f"{bits % 2**64:016x}", group_id)
        for group_id, group in groups
        for doc_id, bits in group
    ]
    assert sort_rows(jobs.simhash_near_dedup(spark, tiny_dir).collect()) == sort_rows(
        expected
    )


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores.values()
    )
    labels = read_rows(data_dir, "labels")
    held_out = [label for label in labels if scores[label["doc_id"]].held_out]
    counts = Counter(
        (label["toxic"], scores[label["doc_id"]].predicted) for label in held_out
    )
    assert (
        counts[1, 1] >= 0.8 * (counts[1, 1] + counts[1, 0])
        and counts[0, 1] <= 0.02 * counts[0, 0]
    )

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert {
        row.doc_id: row for row in jobs.toxicity_scores(spark, tmp_path).collect()
    } == scores


def test_domain_mix_matches_target_shares_and_classifies_languages(spark, data_dir):
    rates = jobs.domain_mix(spark, data_dir).toPandas().sort_values("doc_id")
    posteriors = np.stack(rates.posteriors)
    shares = (
        (rates.rate * rates.n_tokens).to_numpy() @ posteriors / rates.n_tokens.sum()
    )
    assert shares == pytest.approx(list(jobs.DOMAIN_WEIGHTS.values()), abs=1e-3)
    languages = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_numpy()
    )
    assert (
        np.mean(
            np.array(list(jobs.DOMAIN_WEIGHTS))[posteriors[:, :-1].argmax(axis=1)]
            == languages
        )
        > 0.9
    )


def test_html_main_text_extracts_articles_from_sample_pages(spark, data_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    actual = jobs.html_main_text(spark, data_dir).drop("n_template_chars").collect()
    assert sort_rows(actual) == sort_rows(
        map(build_expected_row, read_rows(data_dir, "pages"))
    )


def test_pseudonymizes_pii_and_leaves_other_documents_unchanged(spark, data_dir):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-f]{40}|AKIA\w{16}"
    )
    with temporary_settings(spark, {jobs.KEY_SETTING: "a key made up for this test"}):
        pseudonymized = {
            row.doc_id: row for row in jobs.pii_pseudonyms(spark, data_dir).collect()
        }
    assert sum(row.n_replaced for row in pseudonymized.values()) > 50
    for row in read_rows(data_dir, "documents"):
        text = pseudonymized[row["doc_id"]].text
        assert len(text) == len(row["text"])
        for value in pii_pattern.findall(row["text"]):
            assert (value in text) == (
                len(value) == 16 and value.isdigit() and not passes_luhn(value)
            )
        assert text == row["text"] or re.search(r"\d\d|@|AKIA", row["text"])


def test_embedding_near_dedup_returns_one_row_per_embedding(spark, tiny_dir):
    actual = jobs.embedding_near_dedup(spark, tiny_dir).collect()
    assert sorted(row.vec_id for row in actual) == sorted(
        row["vec_id"] for row in read_rows(tiny_dir, "embeddings")
    )


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tiny_dir, tmp_path_factory):
    """Write the smallest sample dataset with edge-case rows and conflicting column names added."""
    folder = tmp_path_factory.mktemp("odd_corpus")
    sample_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    edge_case_df = make_partitioned_df(
        spark, [(doc_id and doc_id + 10_000, text) for doc_id, text in odd_corpus()]
    )
    sample_df.unionByName(edge_case_df, allowMissingColumns=True).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.read.parquet(f"{tiny_dir}/labels.parquet").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, odd_corpus_dir, tmp_path
):
    result_df = corpus_pipeline.run(spark, odd_corpus_dir, tmp_path)
    tables = [
        pq.read_table(tmp_path / "corpus_pipeline" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    documents = pq.read_table(f"{odd_corpus_dir}/documents.parquet")
    assert all(table.column_names == documents.column_names for table in tables)
    non_toxic, exact_deduped, near_deduped, mixed = (
        table.to_pylist() for table in tables
    )

    toxic_ids = {
        row["doc_id"] for row in read_rows(odd_corpus_dir, "labels") if row["toxic"]
    }
    assert sum(row["doc_id"] in toxic_ids for row in non_toxic) < len(
        toxic_ids
    ) / 2 and len(non_toxic) > 0.85 * len(documents)
    lowercased = [
        [(row["text"] or "").encode().lower() for row in rows]
        for rows in (non_toxic, exact_deduped)
    ]
    assert sorted(set(lowercased[0])) == sorted(lowercased[1])
    groups = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in exact_deduped
    )
    assert sort_rows([row["doc_id"]] for row in near_deduped) == sort_rows(
        [group_id] for group_id, _ in groups
    )
    assert (
        len({reference_simhash(row["text"]) for row in near_deduped})
        == len(near_deduped)
        < len(exact_deduped)
    )
    assert all(row in near_deduped for row in mixed) and any(
        row not in mixed for row in near_deduped
    )
    assert sort_rows(result_df.collect()) == sort_rows(compute_token_digests(mixed))


def test_pipeline_handles_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
