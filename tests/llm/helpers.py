"""Small synthetic test corpora and a reference SimHash implementation."""

import random

from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from riskladder.functions.frames import create_local_df

SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ké",
    "li",
    "mo",
    "nü",
    "pa",
    "re",
    "si",
    "to",
    "vu",
    "ßa",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row rank variant key count branch serial digit spans kept fingerprint ids label node vector".split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_partitioned_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for column name collisions."""
    return create_local_df(spark, rows, schema).selectExpr(
        "*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def odd_corpus(seed: int = 0) -> list[tuple]:
    """Build a corpus with exact and near duplicates, shared passages, periodic and long texts, nulls and reused ids."""
    rng = random.Random(seed)
    passage = prose(rng, 70)
    doc = prose(rng, 150)
    long_text = prose(rng, 12_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        "\x00\x00",
        "a" * 700,
        "ab " * 300,
        "É" * 150,
        "é" * 150,
    ]
    texts += [
        doc,
        doc,
        doc.upper(),
        doc + " end",
        doc.replace(" ", "\n \x0b"),
        long_text,
        long_text + "!",
    ]
    texts += [
        f"{prose(rng, rng.randint(0, 30))} {passage} {prose(rng, rng.randint(0, 30))}"
        for _ in range(25)
    ]
    texts += [
        f"{prose(rng, 9)} {passage[rng.randint(0, 150) : rng.randint(250, 450)]}"
        for _ in range(15)
    ]
    texts += [prose(rng, rng.randint(1, 120)) for _ in range(30)]
    rng.shuffle(texts)
    duplicate = prose(rng, 80)
    id_edge_cases = [
        (None, doc),
        (None, prose(rng, 60)),
        (500, duplicate),
        (500, duplicate),
        (500, prose(rng, 50)),
        (-7, passage),
    ]
    return [*enumerate(texts), *id_edge_cases]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_duplicate_groups(rows):
    groups = []
    for doc_id, text in rows:
        fingerprint = reference_simhash(text)
        matches = [
            group
            for group in groups
            if any(distance(fingerprint, other) <= 3 for _, other in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            sum(matches, [(doc_id, fingerprint)])
        ]
    return [
        (
            min((doc_id for doc_id, _ in group if doc_id is not None), default=None),
            group,
        )
        for group in groups
    ]
