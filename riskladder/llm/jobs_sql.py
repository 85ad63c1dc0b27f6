"""Brute-force DuckDB SQL reference queries for the deduplication jobs, checking every window and every pair."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered
          FROM documents)
    WINDOW same AS (PARTITION BY lowered)"""

SUFFIX_DEDUP_SQL = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
    places AS (
        SELECT doc_id, unnest([{place: i, byte: hex(content[i:i]), is_whole: i + 199 <= octet_length(content),
                                digest: md5_number(content[i:i + 199])}
                               FOR i IN range(1, octet_length(content) + 1)], recursive := true)
        FROM texts),
    starts AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY digest) > 1 AS is_repeat FROM places),
    covered AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone FROM starts),
    runs AS (SELECT *, gone > lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
    FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

SUBSTRING_DEDUP_SQL = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                              ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
        FROM places),
    starts AS (
        SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat FROM windows),
    covered AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM starts)
    SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
