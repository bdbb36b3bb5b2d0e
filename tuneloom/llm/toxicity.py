"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names its targets, so a naive classifier learns to treat identity terms as toxic.
To reduce this bias, each training example is paired with variants whose identity terms are swapped,
and any difference between their logits is penalized.

The model is a sparse logistic regression on binary word and stem features. Weights are non-negative,
so padding an insult with benign text cannot lower its score, and long texts are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    make_valid_utf8,
    sqrt,
    xxhash64,
)

from tuneloom.functions.draws import DEFAULT_SEED, random_bits
from tuneloom.llm.arrays import (
    run_start_mask,
    deduplicate_lists,
    lists,
    counts_to_offsets,
    offsets_to_list_indices,
)
from tuneloom.llm.counterfactuals import IDENTITY_TERMS, IdentitySwapper
from tuneloom.llm.tasks import Columns, map_text_batches, slice_by_text_bytes
from tuneloom.llm.words import split_normalized_words, text_or_empty
from tuneloom.sources import files
from tuneloom.workspace import materialize

DEFAULT_THRESHOLD = 0.3
# Features are whole words plus their 4- to 8-byte prefixes, which inflected forms share.
_STEM_BYTES = range(4, 9)
# Label of one empty pseudo-example, so a model trained on no data flags nothing.
_PRIOR = 0.1
# Minimum odds ratio for selecting a feature. Excludes common words regardless of sample size.
_MIN_ODDS_RATIO = 2
_PREFILTER_BITS = 20
_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Hyperparameters for training the toxicity classifier.

    Training uses at most `max_examples` labelled rows, sampled by a seeded hash, and the
    `max_features` features most associated with toxicity in that sample. These two limits bound all
    broadcast and collected data. `sparsity` is the L1 penalty, and `fairness` is the penalty on the
    squared logit difference between an example and its `counterfactuals`.
    """

    max_examples: int = 50_000
    max_features: int = 4096
    sparsity: float = 1.0
    fairness: float = 1.0
    counterfactuals: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    sweeps: int = 30
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: sorted feature hashes, their weights, and the bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. Null text is scored as an empty string."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for row_slice in slice_by_text_bytes(texts):
                feature_idx, offsets = _match_known_features(
                    texts[row_slice], self.features
                )
                np.add.at(
                    logits[row_slice],
                    offsets_to_list_indices(offsets),
                    self.weights[feature_idx],
                )
            return pa.array(_sigmoid(logits))

        return probability(make_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        arrays = {"features": self.features.tolist(), "weights": self.weights.tolist()}
        files.write_json_record(spark, path, arrays | {"bias": self.bias})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        if (record := files.read_record(spark, path)) is None:
            raise FileNotFoundError(f"There is no toxicity model at {path}.")
        features = np.array(record["features"], np.uint64)
        return cls(features, np.array(record["weights"]), record["bias"])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train a model on the documents listed in `labels`, which has `doc_id` and `toxic` (0 or 1).

    Labels with a null ID, a null value or no matching document are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. Scores depend only on
    the text.
    """
    is_toxic = (col("toxic").cast("int") > 0).alias("toxic")
    valid_labels = labels.select("doc_id", is_toxic).dropna()
    valid_labels = valid_labels.orderBy(
        random_bits(settings.seed, "examples", "doc_id"), "toxic"
    )
    texts = documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    labelled = texts.join(
        broadcast(valid_labels.limit(settings.max_examples)), "doc_id"
    )
    examples = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))

    ranked_features = _select_features(examples, settings.max_features)
    features = np.sort(ranked_features)
    # Reapply the limit, since many distinct texts could share one labelled ID.
    encoded = (
        _encode_examples(examples, features, settings)
        .orderBy("order")
        .limit(settings.max_examples)
    )
    weights, bias = _fit_logistic_regression(
        encoded.toArrow(), np.searchsorted(features, ranked_features), settings
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (0 or 1) per row, even for null or duplicate IDs."""
    scored = documents.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(model.score(col("text")) < threshold)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences, for whole words and each stem length."""
    words = split_normalized_words(texts)
    text_idx = offsets_to_list_indices(words.offsets)
    yield text_idx, words.hashes()
    for word_idx, hashes in map(words.stems, _STEM_BYTES):
        yield text_idx[word_idx], hashes


def _build_feature_sets(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]], num_texts: int
) -> tuple[np.ndarray, ...]:
    """Group feature occurrences by text and return the deduplicated values and their offsets."""
    text_idx, values = map(np.concatenate, zip(*occurrences))
    offsets = counts_to_offsets(np.bincount(text_idx, minlength=num_texts))
    return deduplicate_lists(values[np.argsort(text_idx, kind="stable")], offsets)


def _match_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's features as indices into the sorted `vocabulary`, with their offsets."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True

    def look_up(
        text_idx: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_idx = np.flatnonzero(
            prefilter.take((hashes >> (64 - _PREFILTER_BITS)).view(np.int64))
        )
        feature_idx = np.searchsorted(vocabulary[:-1], hashes[candidate_idx])
        is_match = vocabulary[feature_idx] == hashes[candidate_idx]
        return text_idx[candidate_idx[is_match]], feature_idx[is_match]

    return _build_feature_sets(starmap(look_up, _extract_features(texts)), len(texts))


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Return the features most associated with toxicity by a chi-squared test, strongest first."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = _build_feature_sets(
            _extract_features(batch["text"]), len(batch)
        )
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        order = np.argsort(hashes)
        starts = np.flatnonzero(run_start_mask(hashes[order]))
        return {
            "feature": hashes[order[starts]].view(np.int64),
            "texts": np.diff(starts, append=len(order)),
            "toxic": np.add.reduceat(is_toxic[order], starts, dtype=np.int64),
        }

    num_examples, num_positives = examples.agg(count("*"), count_if("toxic")).first()
    base_rate = num_positives / max(num_examples, 1)
    counts = map_text_batches(
        examples,
        count_features,
        "feature bigint, texts long, toxic long",
        _COUNT_BATCH_BYTES,
    )
    doc_freq = F.sum("texts")
    toxic_freq = F.sum("toxic")
    association = (toxic_freq - doc_freq * base_rate) / sqrt(
        doc_freq * (num_examples + 1 - doc_freq)
    )
    is_informative = (toxic_freq > 1) & (
        toxic_freq * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (doc_freq - toxic_freq) * base_rate
    )
    top_features = (
        counts.groupBy("feature")
        .agg(association.alias("excess"), is_informative.alias("telling"))
        .filter("telling")
        .orderBy(desc("excess"), "feature")
        .limit(limit)
    )
    return top_features.toArrow()["feature"].to_numpy().view(np.uint64)


def _encode_examples(
    examples: DataFrame, features: np.ndarray, settings: ToxicityTrainingSettings
) -> DataFrame:
    """Encode each example and its counterfactuals as lists of feature indices."""
    swapper = IdentitySwapper(settings.identity_terms)
    num_variants = settings.counterfactuals

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        variants = [
            swapper.variants(text, num_variants) for text in batch["text"].to_pylist()
        ]
        swapped = pa.array(variants, pa.list_(pa.string())).flatten()
        return {
            "order": batch["order"],
            "toxic": batch["toxic"],
            "features": lists(*_match_known_features(batch["text"], features)),
            "swapped": lists(
                lists(*_match_known_features(swapped, features)),
                counts_to_offsets(list(map(len, variants))),
            ),
        }

    schema = (
        "order bigint, toxic boolean, features array<int>, swapped array<array<int>>"
    )
    return map_text_batches(
        examples.withColumn("order", xxhash64("text")), encode_batch, schema
    )


def _fit_logistic_regression(
    examples: pa.Table, feature_order: np.ndarray, settings: ToxicityTrainingSettings
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent in `feature_order`, with clipped Newton steps."""
    labels = np.append(examples["toxic"].to_numpy(), _PRIOR)
    feature_lists = examples["features"].combine_chunks()
    rows_by_feature = _group_by_feature(
        feature_lists.flatten().to_numpy(),
        pc.list_parent_indices(feature_lists).to_numpy(),
        len(feature_order),
    )
    differences, num_pairs = _differences(examples)
    diffs_by_feature = _group_by_feature(
        differences[:, 0], differences[:, 1:], len(feature_order)
    )
    pairing_penalty = 2 * settings.fairness / max(settings.counterfactuals, 1)

    weights = np.zeros(len(feature_order))
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    logits = np.full(len(labels), bias)
    logit_gaps = np.zeros(num_pairs)
    for _ in range(settings.sweeps):
        for feature in feature_order:
            rows, (pair_idx, sign) = (
                rows_by_feature[feature],
                diffs_by_feature[feature].T,
            )
            scores = _sigmoid(logits[rows])
            gradient = (scores - labels[rows]).sum() + pairing_penalty * logit_gaps[
                pair_idx
            ] @ sign
            hessian = scores @ (1 - scores) + pairing_penalty * len(pair_idx)
            step = max(
                _newton_step(gradient + settings.sparsity, hessian), -weights[feature]
            )
            weights[feature] += step
            logits[rows] += step
            logit_gaps[pair_idx] += step * sign
        scores = _sigmoid(logits)
        step = _newton_step((scores - labels).sum(), scores @ (1 - scores))
        bias += step
        logits += step
    return weights, bias


def _differences(examples: pa.Table) -> tuple[np.ndarray, int]:
    """Return the feature differences between examples and counterfactuals, and the pair count.

    Each difference is a (feature index, pair index, sign) row. The sign is 1 if only the original
    has the feature and -1 if only the counterfactual does.
    """
    paired = examples.filter(pc.greater(pc.list_value_length(examples["swapped"]), 0))
    differences, pair_idx = [], 0
    for features, variants in zip(paired["features"], paired["swapped"]):
        original = set(features.as_py())
        for variant in variants.as_py():
            changed = original.symmetric_difference(variant)
            differences += [
                (feature, pair_idx, 1 if feature in original else -1)
                for feature in changed
            ]
            pair_idx += 1
    return np.array(differences, np.int64).reshape(-1, 3), pair_idx


def _group_by_feature(
    features: np.ndarray, entries: np.ndarray, num_features: int
) -> list[np.ndarray]:
    ends = np.cumsum(np.bincount(features, minlength=num_features))
    return np.split(entries[np.argsort(features, kind="stable")], ends[:-1])


def _newton_step(gradient: float, hessian: float) -> float:
    """Return a Newton step clipped to [-2, 2], as logistic loss has little curvature far from zero."""
    return float(-gradient / max(hessian, abs(gradient) / 2, 1e-12))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
