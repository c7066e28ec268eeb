"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are fitted with FTRL-Proximal under an elastic-net penalty (McMahan et al., "Ad click
prediction", KDD 2013), which leaves most of them at exactly zero. Temperature scaling, fitted on
held-out examples, converts the scores into calibrated probabilities (Guo et al., "On
calibration of modern neural networks", ICML 2017).

Document frequencies are computed over all labelled documents, and predictions use the full text. Only
model fitting uses a sample, which is bounded in size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.llm.frames import (
    unique_column_names,
    materialise_lookup_table,
    create_broadcast_table,
)
from areapulse.llm.tasks import prepare_workers, run_starts
from areapulse.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_FEATURES_PER_ROW = 1 << 10
_EXCERPT_WORD_COUNTS = (1, 2, 4, 8, 16, 32)
_LETTER = regex.compile(r"\p{L}")

# A text's feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, shared equally across languages, and FTRL-Proximal hyperparameters."""

    sample_rows: int = 4000
    sample_bytes: int = 32 << 20
    steps: int = 16_000
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Sparse classifier. ``weights`` stores only non-zero features; ``rows`` maps all others to a shared zero row."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        features, values = _tf_idf(text, self.idf)
        probs = _softmax(
            (values @ self.weights.take(self.rows[features], axis=0)).astype(float)
            / self.temperature
        )
        return self.languages[probs.argmax()], float(probs.max())


def has_letter() -> Column:
    return F.col("text").rlike(_LETTER.pattern)


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns only, ignoring rows with a null language or no letters.

    Sampling is based on a hash of the text, so the model does not depend on row order.
    Each sampled text is augmented with a short excerpt, so the weights and temperature also suit short texts.
    """
    prepare_workers(labelled_docs.sparkSession)
    labelled_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & has_letter()
    )
    frequencies = _document_frequencies(labelled_docs)
    sample, document_count = _sample_training_texts(labelled_docs, config)
    idf = (np.log((1 + document_count) / (1 + frequencies)) + 1).astype(np.float32)

    languages = sorted(sample)
    rng = np.random.default_rng(0)
    training_set, calibration_set = [], []
    for label, language in enumerate(languages):
        for index, text in enumerate(sample[language]):
            examples = [
                (_tf_idf(variant, idf), label)
                for variant in (text, _sample_excerpt(text, rng))
            ]
            (calibration_set if index % 5 == 4 else training_set).extend(examples)

    weights = fit_ftrl(training_set, len(languages), config)
    logits = np.array(
        [values @ weights[features] for (features, values), _ in calibration_set], float
    )
    temperature = (
        fit_temperature(logits, np.array([label for _, label in calibration_set]))
        if calibration_set
        else 1.0
    )

    nonzero_mask = weights.any(axis=1)
    row_indices = (np.cumsum(nonzero_mask) * nonzero_mask).astype(np.int32)
    return LanguageModel(
        languages,
        idf,
        row_indices,
        np.insert(weights[nonzero_mask], 0, 0, axis=0),
        temperature,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only the full ``text`` and no shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. All rows are preserved, including
    duplicates. Existing columns with either name are overwritten.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    # Mark the UDF as nondeterministic; otherwise a filter on the result would be pushed down and evaluate it twice.
    (prediction_col,) = unique_column_names(docs, "prediction")
    docs = docs.withColumn(prediction_col, predict.asNondeterministic()("text"))
    return docs.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def fit_ftrl(
    examples: Sequence[tuple[SparseVector, int]],
    class_count: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit a feature-by-class weight matrix with up to ``config.steps`` updates, cycling over the shuffled examples."""
    linear_accum, squared_accum = np.zeros((2, _NUM_FEATURES, class_count), np.float32)

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        soft_thresholded = linear.clip(-config.l1, config.l1) - linear
        return soft_thresholded / (
            (config.beta + np.sqrt(squared)) / config.alpha + config.l2
        )

    order = np.random.default_rng(0).permutation(len(examples))
    for index in np.resize(order, min(config.steps, 10 * len(order))):
        (features, values), label = examples[index]
        linear, squared = linear_accum.take(features, axis=0), squared_accum.take(
            features, axis=0
        )
        weights = compute_weights(linear, squared)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = values[:, None] * errors
        new_squared = squared + gradient * gradient
        linear_accum[features] = (
            linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(squared)) / config.alpha * weights
        )
        squared_accum[features] = new_squared
    return compute_weights(linear_accum, squared_accum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises log loss.

    As in Platt scaling, the targets are smoothed so that perfectly classified examples
    do not drive the temperature to zero.
    """
    example_count, class_count = logits.shape
    targets = (example_count * np.eye(class_count)[labels] + 1) / (
        example_count + class_count
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _ngram_counts(text: str) -> SparseVector:
    """Count hashed n-grams in the lowercased, space-padded text, treating control characters as spaces."""
    code_points = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32), ord(" ")
    )
    hashes = []
    state = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        # Knuth's multiplier, the prime nearest to 2 ** 32 divided by the golden ratio.
        state = (state[:-1] + code_points[offset:]) * np.uint32(2654435761)
        hashes.append(state)
    features = np.concatenate(hashes) >> (32 - _FEATURE_BITS)
    features.sort()
    starts = run_starts(features)
    return features[starts], np.concatenate([starts[1:], [len(features)]]) - starts


def _tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    length = rng.choice(_EXCERPT_WORD_COUNTS)
    start = rng.integers(max(1, len(words) - length + 1))
    return " ".join(words[start : start + length])


def _document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    """Count the texts that contain each feature, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[_ngram_counts(text.as_py())[0]] += 1
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": features, "texts": doc_counts[features]})

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES, np.int64)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def _sample_training_texts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> tuple[dict[str, list[str]], int]:
    """Return distinct texts by language, sampled round-robin up to the size limits, and the total row count."""
    keyed_docs = labelled_docs.withColumn("key", F.xxhash64("lang", "text"))
    key_counts = materialize(
        keyed_docs.groupBy("lang", "key", F.octet_length("text").alias("bytes")).count()
    )
    language_stats = materialise_lookup_table(
        key_counts.groupBy("lang").agg(
            F.count("*").alias("texts"), F.min("key").alias("least")
        )
    )

    # Hashes are uniform, so this approximates a text's rank within its language without sorting a skewed partition.
    approx_rank = (F.col("key").cast("double") - F.col("least")) * F.col("texts")
    candidates = (
        key_counts.join(language_stats, "lang")
        .orderBy(approx_rank, "key")
        .limit(config.sample_rows)
    )
    sampled_keys = []
    remaining_bytes = config.sample_bytes
    for key, size in candidates.select("key", "bytes").collect():
        if size <= remaining_bytes:
            sampled_keys.append((key,))
            remaining_bytes -= size

    sampled_keys_df = create_broadcast_table(
        labelled_docs.sparkSession, sampled_keys, "key long"
    )
    sample = defaultdict(list)
    for _, language, text in sorted(
        keyed_docs.join(sampled_keys_df, "key")
        .select("key", "lang", "text")
        .distinct()
        .collect()
    ):
        sample[language].append(text)
    return sample, key_counts.agg(F.sum("count")).first()[0] or 0
