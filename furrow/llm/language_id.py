"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are trained on a bounded sample using
FTRL-Proximal, whose elastic-net penalty produces a sparse model (McMahan et al., "Ad Click Prediction: a View from
the Trenches", 2013). Training runs in parallel on shards of the sample, and optimiser states are averaged after each
epoch. Finally, temperature scaling on held-out examples calibrates the scores as probabilities.
"""

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.expressions import utf8_bytes
from furrow.llm.tasks import Batches, count_slots, make_row_udf, uniform_hash
from furrow.scaling.scratch import materialize_as_parquet, cached

UNDETERMINED = "und"
MIN_SCORE = 0.5

# These two limits bound the size of the broadcast model.
FEATURE_BITS = 18
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NUM_SHARDS = 8
_CALIBRATION_INTERVAL = 5
_EXCERPT_WORDS = (1, 2, 4, 12)
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class FtrlConfig(NamedTuple):
    """FTRL-Proximal hyperparameters: learning rate, damping, L1 and L2 penalties, and number of epochs."""

    rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the adjusted gradient sums and the sums of squared gradients."""
        grad_sums, squared_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.damping + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def step(self, state: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
        """Return the `state` delta for the active features of one training example."""
        weights = self.weights(state)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradients = np.outer(values, errors)
        inverse_rate_delta = (
            np.sqrt(state[1] + gradients**2) - np.sqrt(state[1])
        ) / self.rate
        return np.stack([gradients - inverse_rate_delta * weights, gradients**2])


class LanguageModel(NamedTuple):
    """A fitted classifier. `rows` maps each feature to its row in `weights`; inactive features share a zero row."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = _tf_idf(text, self.idf)
        return (values @ self.weights[self.rows[features]]).astype(float)


def fit_language_model(
    documents: DataFrame,
    max_examples_per_language: int = 2_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Fit a language classifier on the `text` and `lang` columns, skipping rows with a null language or no letters.

    Up to `max_examples_per_language` distinct texts per language are sampled by hash for training and calibration.
    Each is augmented with a few short excerpts to improve accuracy on short texts. If no rows are usable, the returned
    model has no languages.
    """
    labelled_df = documents.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    counts = labelled_df.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    counts = sorted(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` holds more than {MAX_LANGUAGES} languages.")
    languages = tuple(row.lang for row in counts)

    doc_frequencies = count_slots(
        labelled_df.select(utf8_bytes().alias("text")),
        _extract_features,
        2**FEATURE_BITS,
    )
    idf = 1 + np.log(
        (1 + sum(row.rows for row in counts)) / (1 + doc_frequencies)
    ).astype(np.float32)
    if not languages:
        return _build_sparse_model(languages, idf, np.zeros((len(idf), 0), np.float32))

    examples = _sample_examples(
        labelled_df, {row.lang: row.texts for row in counts}, max_examples_per_language
    )
    with cached(examples.repartition(_NUM_SHARDS, "shard")) as shards:
        model = _build_sparse_model(
            languages,
            idf,
            _train(shards.filter("NOT calibrates"), idf, len(languages), ftrl),
        )
        return model._replace(
            temperature=_fit_temperature(shards.filter("calibrates"), model)
        )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, its most likely language as `lang_pred`, and that probability as `score`.

    Predictions use the full text and ignore other columns. The result is `und` with score 0 if the text is null or has
    no letters, or if the model has no languages. Ties are broken by language name. There is one output row per input
    row, including duplicates and null ids, so empty input produces empty output.
    """
    return documents.select(
        "doc_id", _predict_language(model).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, preserving all columns.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    has_letter = F.col("text").cast("string").rlike(_LETTER_PATTERN)
    return documents.filter(
        has_letter & (_predict_language(model)["score"] >= min_score)
        if model.languages
        else has_letter
    )


def _predict_language(model: LanguageModel) -> Column:
    def language(text_bytes: bytes) -> tuple[str, float]:
        text = text_bytes.decode(errors="replace")
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(model.logits(text) / model.temperature)
        return model.languages[probabilities.argmax()], float(probabilities.max())

    return make_row_udf(language, "struct<lang_pred: string, score: double>")(
        utf8_bytes()
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed lower-case character n-grams and their counts. ASCII digits and punctuation separate words."""
    words = text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()
    code_points = np.frombuffer(
        b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), np.uint32
    )
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    return np.unique(np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and L2-normalised TF-IDF values. Unseen features add to the norm, lowering scores."""
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / max(np.linalg.norm(values), 1)


def _extract_features(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for text in batch["text"]:
            yield _count_ngrams(text.as_py().decode(errors="replace"))[0]


def _sample_examples(
    labelled_df: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language, taking those with the lowest hashes.

    Texts are first downsampled to about 1.25 times `limit` to bound the shuffle and the hashes collected to the driver.
    """
    label = (F.array_position(F.lit(list(distinct_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    fractions = F.lit(
        [(1.25 * limit + 32) / max(count, 1) for count in distinct_counts.values()]
    )
    sampled_df = labelled_df.select(
        utf8_bytes().alias("text"),
        label.alias("label"),
        uniform_hash("text").alias("draw"),
    )
    sampled_df = materialize_as_parquet(
        sampled_df.filter(F.col("draw") < fractions[F.col("label")]).distinct()
    )
    keys = (
        sampled_df.select("label", "draw")
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    labels = keys["label"].to_numpy()
    ranks = np.arange(1, len(labels) + 1) - np.searchsorted(labels, labels)
    selected_keys = labelled_df.sparkSession.createDataFrame(
        keys.append_column("rank", [ranks]).filter(ranks <= limit)
    )
    split_columns = {
        "shard": F.col("rank") % _NUM_SHARDS,
        "calibrates": F.col("rank") % _CALIBRATION_INTERVAL == 0,
    }
    return sampled_df.join(F.broadcast(selected_keys), ["label", "draw"]).withColumns(
        split_columns
    )


def _augment_with_excerpts(shard: pa.Table, seed: int) -> Iterator[tuple[str, int]]:
    """Yield each text and random excerpts of it with their label, interleaving languages in a deterministic order."""
    rng = random.Random(seed)
    shard = shard.sort_by([("rank", "descending"), ("label", "ascending")])
    for text_bytes, label in zip(shard["text"], shard["label"].to_pylist()):
        text = text_bytes.as_py().decode(errors="replace")
        words = text.split()
        yield text, label
        for length in _EXCERPT_WORDS:
            if length < len(words):
                start = rng.randrange(len(words) - length + 1)
                yield " ".join(words[start : start + length]), label


def _train(
    examples: DataFrame, idf: np.ndarray, num_classes: int, ftrl: FtrlConfig
) -> np.ndarray:
    """Train weights per feature and class, averaging the shards' non-zero state deltas in Spark after each epoch."""
    shape = (2, len(idf), num_classes)

    def compute_mean_deltas(
        epoch: int, nonzero_indices: np.ndarray, nonzero_values: np.ndarray
    ) -> pa.Table:
        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = np.zeros(shape, np.float32)
            local_state.flat[nonzero_indices] = nonzero_values
            for text, label in _augment_with_excerpts(shard, epoch):
                features, values = _tf_idf(text, idf)
                feature_state = local_state[:, features]
                local_state[:, features] = feature_state + ftrl.step(
                    feature_state, values, label
                )
            local_state.flat[nonzero_indices] -= nonzero_values
            changed_indices = np.flatnonzero(local_state)
            return pa.table(
                {
                    "cell": changed_indices,
                    "change": local_state.flat[changed_indices].astype(float),
                }
            )

        deltas = examples.groupBy("shard").applyInArrow(
            train_shard, "cell long, change double"
        )
        return deltas.groupBy("cell").agg(F.avg("change").alias("change")).toArrow()

    state = np.zeros(shape, np.float32)
    for epoch in range(ftrl.epochs):
        mean_deltas = compute_mean_deltas(
            epoch, np.flatnonzero(state).astype(np.int32), state[state != 0]
        )
        state.flat[mean_deltas["cell"].to_numpy()] += mean_deltas["change"].to_numpy()
    return ftrl.weights(state)


def _build_sparse_model(
    languages: tuple[str, ...], idf: np.ndarray, weights: np.ndarray
) -> LanguageModel:
    is_active = weights.any(axis=1)
    row_indices = np.where(is_active, np.cumsum(is_active), 0).astype(np.int32)
    return LanguageModel(
        languages, idf, row_indices, np.insert(weights[is_active], 0, 0, axis=0)
    )


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimises log loss, weakly regularised towards 1 in case examples are few or easy."""

    def compute_losses(shard: pa.Table) -> pa.Table:
        total_losses = np.zeros(len(_TEMPERATURES))
        for text, label in _augment_with_excerpts(shard, 0):
            scaled_logits = model.logits(text) / _TEMPERATURES[:, None]
            total_losses += (
                np.logaddexp.reduce(scaled_logits, axis=1) - scaled_logits[:, label]
            )
        return pa.table({"losses": [total_losses]})

    shard_losses = (
        examples.groupBy("shard")
        .applyInArrow(compute_losses, "losses array<double>")
        .collect()
    )
    total_losses = sum(
        (np.array(row.losses) for row in shard_losses), (np.log(_TEMPERATURES) / 2) ** 2
    )
    return float(_TEMPERATURES[total_losses.argmin()])
