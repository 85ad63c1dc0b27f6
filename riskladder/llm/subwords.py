"""A fastText-style bag-of-subwords text classifier (Joulin, Grave, Bojanowski and Mikolov 2017).

A text's subwords are its lowercased words and their character n-grams. Their embeddings are averaged and passed to
a linear softmax layer; both are trained jointly. An out-of-vocabulary misspelling still shares most of its n-grams,
and therefore their embeddings, with the intended word.

Only discriminative subwords get an embedding; all others map to the zero vector. This keeps the model small and
stops the many neutral words in a long text from overwhelming the few informative ones. Spark counts the subwords
and builds the bags; gradient descent runs in NumPy on a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskladder.domain import SEED
from riskladder.functions.arrow import to_lists, to_ragged_lists
from riskladder.functions.frames import aggregate
from riskladder.llm.batches import (
    GOLDEN_RATIO_64,
    SPACE,
    Words,
    block_slices,
    lengths_to_offsets,
    byte_view,
    ranges,
    iter_text_blocks,
)
from riskladder.llm.corpus import text_or_empty
from riskladder.llm.staging import scratch
from riskladder.session import core_count, ship_package

# Trigrams of offensive words occur in too many harmless words.
SHORTEST_NGRAM, LONGEST_NGRAM = 4, 6
PUNCTUATION = b'.,;:?"()'

# Smoothing term added to the word count when averaging, so a single n-gram can't dominate a short text.
NEUTRAL_WORDS = 30

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION)), np.uint8
)
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. ``max_examples`` limits the training set size and ``max_subwords`` the model size.

    A subword gets an embedding if its rate in some class exceeds ``min_lift`` times its rate in the others, with a
    log-likelihood ratio of at least ``min_evidence``. With ``balanced``, training samples every class equally often,
    so a rare class gets high scores, but the probabilities no longer reflect the class priors.
    """

    max_examples: int = 30_000
    max_subwords: int = 4096
    min_lift: float = 4.0
    min_evidence: float = 6.0
    dimensions: int = 16
    n_steps: int = 1000
    batch_size: int = 128
    learning_rate: float = 0.01
    balanced: bool = True


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted classifier. ``subwords`` holds sorted hashes, one per row of ``embeddings``."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, text: Column) -> Column:
        """Return a struct of the full text's ``n_words`` and class ``probabilities`` (bias only if it has no words)."""

        @F.arrow_udf("n_words long, probabilities array<double>")
        def subword_softmax(texts: pa.Array) -> pa.Array:
            predictions = [
                self.predict(texts[rows]) for rows in block_slices(texts)
            ] or [self.predict(texts)]
            n_words, probabilities = map(np.concatenate, zip(*predictions))
            return pa.StructArray.from_arrays(
                [n_words, to_lists(probabilities)], ["n_words", "probabilities"]
            )

        return subword_softmax(text)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and class probabilities. Runs inside a Spark task."""
        words, token_ids, vocabulary = _tokenize(texts)
        word_ids, subword_ids = _find_known_subwords(vocabulary, self.subwords)
        text_idx = np.repeat(np.arange(len(texts)), words.counts)
        # Averaging and the linear layer commute, so each distinct word is projected once.
        word_logits = [
            np.bincount(word_ids, column[subword_ids], len(vocabulary))
            for column in (self.embeddings @ self.weights).T
        ]
        sums = np.column_stack(
            [
                np.bincount(text_idx, logits[token_ids], len(texts))
                for logits in word_logits
            ]
        )
        return words.counts, _softmax(
            sums / (words.counts + NEUTRAL_WORDS)[:, None] + self.bias
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    n_classes: int,
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordClassifier:
    """Fit a classifier on at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has a ``doc_id`` and a zero-based ``label``; out-of-range labels and null ids are ignored. Examples are
    deduplicated. With no examples, all classes are equally likely.
    """
    spark = documents.sparkSession
    ship_package(spark)
    valid_labels = labels.where(
        f"doc_id IS NOT NULL AND label BETWEEN 0 AND {n_classes - 1}"
    ).select("doc_id", "label")
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(settings.max_examples)
    )
    sample = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = aggregate(sample, ["doc_id", "label"], "min(text) AS text").selectExpr(
        "text", "int(label) AS label"
    )
    with scratch(labelled.distinct().repartition(core_count(spark))) as examples:
        subwords = _select_discriminative_subwords(examples, n_classes, settings)
        bags = examples.withColumn("draw", F.xxhash64("text", "label")).mapInArrow(
            partial(_build_subword_bags, subwords),
            "draw long, label int, rows array<int>, shares array<float>",
        )
        return train(bags.toArrow().sort_by("draw"), subwords, n_classes, settings)


def train(
    bags: pa.Table, subwords: np.ndarray, n_classes: int, settings: ClassifierSettings
) -> SubwordClassifier:
    """Minimise cross-entropy jointly over embeddings, weights and bias, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(SEED)
    embeddings = np.zeros((len(subwords), settings.dimensions), np.float32)
    weights = rng.standard_normal((settings.dimensions, n_classes), np.float32)
    bias = np.zeros(n_classes, np.float32)
    labels = bags["label"].to_numpy()
    sizes = pc.list_value_length(bags["rows"]).to_numpy()
    subword_ids, frequencies = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("rows", "shares")
    )
    offsets = lengths_to_offsets(sizes)
    batch_rows = np.arange(settings.batch_size)
    cum_sample_weights = np.cumsum(
        1 / np.bincount(labels)[labels] if settings.balanced else np.ones(len(labels))
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in (embeddings, weights, bias)
    ]
    for step in range(1, settings.n_steps + 1 if len(bags) else 0):
        batch = np.searchsorted(
            cum_sample_weights, cum_sample_weights[-1] * rng.random(settings.batch_size)
        )
        entries = ranges(offsets[batch], sizes[batch])
        inputs = np.zeros((len(batch), len(subwords)), np.float32)
        inputs[np.repeat(batch_rows, sizes[batch]), subword_ids[entries]] = frequencies[
            entries
        ]
        pooled = inputs @ embeddings
        errors = _softmax(pooled @ weights + bias)
        errors[batch_rows, labels[batch]] -= 1
        gradients = (
            inputs.T @ (errors @ weights.T),
            pooled.T @ errors,
            errors.sum(axis=0),
        )
        step_size = settings.learning_rate * (1 - (step - 1) / settings.n_steps)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            (embeddings, weights, bias), gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= (
                step_size
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
    return SubwordClassifier(subwords, embeddings, weights, bias)


def _select_discriminative_subwords(
    examples: DataFrame, n_classes: int, settings: ClassifierSettings
) -> np.ndarray:
    """Select the top subwords by log-likelihood ratio among those much more common in one class than in the rest."""
    names = [f"n_{label}" for label in range(n_classes)]
    sums = [f"sum({name}) AS {name}" for name in names]
    schema = "subword long, " + ", ".join(f"{name} double" for name in names)
    with scratch(
        aggregate(
            examples.mapInArrow(partial(_count_subwords, names), schema),
            ["subword"],
            *sums,
        )
    ) as counts:
        totals = np.array(
            [total or 0.0 for total in aggregate(counts, [], *sums).first()]
        )
        score_exprs = ["0D", "0D"]
        for name, prior in zip(names, totals / max(totals.sum(), 1)):
            if 0 < prior < 1:
                n_rest = f"(n - {name})"
                exceeds_min_lift = f"{name} / {prior}D > {settings.min_lift}D * {n_rest} / {1 - prior}D"
                llr = f"{name} * ln({name} / n / {prior}D) + coalesce({n_rest} * ln({n_rest} / n / {1 - prior}D), 0)"
                score_exprs.append(f"if({exceeds_min_lift}, {llr}, 0)")
        with_total = counts.withColumn("n", F.expr(" + ".join(names)))
        scored = with_total.withColumn(
            "evidence", F.greatest(*map(F.expr, score_exprs))
        )
        ranked = scored.where(F.col("evidence") >= settings.min_evidence).orderBy(
            F.desc("evidence"), "subword"
        )
        selected = ranked.limit(settings.max_subwords).select("subword").toArrow()
    return np.sort(selected["subword"].to_numpy().view(np.uint64))


def _count_subwords(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count subword occurrences per class, counting each distinct word once per text."""
    for block in iter_text_blocks(batches):
        words, token_ids, vocabulary = _tokenize(block["text"])
        text_idx, word_ids, _ = _word_counts(words, token_ids)
        labels = block["label"].to_numpy()[text_idx]
        source_word_ids, hashes = map(np.concatenate, zip(*_subword_hashes(vocabulary)))
        codes, subwords = pd.factorize(hashes)
        doc_freqs = (
            np.bincount(word_ids[labels == label], minlength=len(vocabulary))
            for label in range(len(names))
        )
        counts = [
            np.bincount(codes, doc_freq[source_word_ids]).astype(np.float64)
            for doc_freq in doc_freqs
        ]
        yield pa.record_batch([subwords.view(np.int64), *counts], ["subword", *names])


def _build_subword_bags(
    subwords: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as the embedding indices of its known subwords and their smoothed per-word frequencies."""
    for block in iter_text_blocks(batches):
        words, token_ids, vocabulary = _tokenize(block["text"])
        text_idx, word_ids, counts = _word_counts(words, token_ids)
        source_word_ids, subword_ids = _find_known_subwords(vocabulary, subwords)
        n_known = np.bincount(source_word_ids, minlength=len(vocabulary))
        subword_ids = subword_ids[np.argsort(source_word_ids)][
            ranges(lengths_to_offsets(n_known)[word_ids], n_known[word_ids])
        ]
        pairs, pair_idx = np.unique(
            (np.repeat(text_idx, n_known[word_ids]) << 32) | subword_ids,
            return_inverse=True,
        )
        text_idx, subword_ids = np.divmod(pairs, 1 << 32)
        frequencies = np.bincount(pair_idx, np.repeat(counts, n_known[word_ids])) / (
            words.counts[text_idx] + NEUTRAL_WORDS
        )
        sizes = np.bincount(text_idx, minlength=len(block))
        bags = [
            to_ragged_lists(subword_ids.astype(np.int32), sizes),
            to_ragged_lists(frequencies.astype(np.float32), sizes),
        ]
        yield pa.record_batch(
            [block["draw"], block["label"], *bags], ["draw", "label", "rows", "shares"]
        )


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    data, offsets = byte_view(texts)
    words = Words.of_bytes(_PUNCTUATION_TO_SPACE[data], offsets)
    return words, *words.numbered()


def _word_counts(
    words: Words, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, word id) pairs and their counts."""
    text_idx = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs, counts = np.unique((text_idx << 32) | token_ids, return_counts=True)
    return *np.divmod(pairs, 1 << 32), counts


def _subword_hashes(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and hashes for whole words, then for each n-gram length. Spaces mark word boundaries."""
    vocabulary_text = (
        " " + byte_view(vocabulary)[0].tobytes().decode(errors="replace").lower()
    )
    yield np.arange(len(vocabulary)), np.fromiter(
        map(xxh3_64_intdigest, vocabulary_text.encode().split()), np.uint64
    )
    code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), np.uint32)
    word_ids = np.cumsum(code_points == SPACE, dtype=np.int32) - 1
    hashes = code_points * GOLDEN_RATIO_64
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_RATIO_64
        if length >= SHORTEST_NGRAM:
            within_word = (
                word_ids[: len(hashes)] == word_ids[length - 2 :][: len(hashes)]
            )
            yield word_ids[: len(hashes)][within_word], hashes[within_word]


def _find_known_subwords(
    vocabulary: pa.Array, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and subword index for each occurrence of one of ``subwords`` in the vocabulary."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[subwords >> (64 - _PREFILTER_BITS)] = True
    index = pd.Index(subwords)
    matched_word_ids = []
    matched_subword_ids = []
    for word_ids, hashes in _subword_hashes(vocabulary):
        is_candidate = prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        subword_ids = index.get_indexer(hashes[is_candidate])
        matched_word_ids.append(word_ids[is_candidate][subword_ids >= 0])
        matched_subword_ids.append(subword_ids[subword_ids >= 0])
    return np.concatenate(matched_word_ids), np.concatenate(matched_subword_ids)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
