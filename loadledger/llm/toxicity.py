"""A toxicity classifier trained with positive-unlabelled (PU) learning, so no labelled clean documents are needed.

Unlabelled text is a mixture of clean text and a known fraction of toxic text, the class *prior*. The loss on clean text
can therefore be estimated as the loss on unlabelled text minus the prior times the same loss on toxic text. A flexible
model can drive that estimate below zero by overfitting the toxic examples, so it is clamped at zero (Kiryo, Niu,
du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in word, prefix and suffix counts, normalized by the square root of the text length. Weights are
non-negative, so adding harmless words cannot cancel out a toxic one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    xxhash64,
)

from loadledger.llm import ragged
from loadledger.llm.columns import null_as_empty
from loadledger.llm.workers import (
    clear_model_caches,
    map_texts,
    release_memory,
    ship_library,
    iter_text_chunk_slices,
)
from loadledger.scratch import Scratch

AFFIX_BYTE_LENGTHS = range(4, 9)
# ASCII letters and digits, plus every byte of a non-ASCII character.
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Minimum word count for length normalization, so one borderline word doesn't flag a short text.
MIN_WORDS = 25
# Bytes of text per chunk when extracting the full feature set.
SCREENING_BYTES = 1 << 19
STEPS, STEP_SIZE = 400, 0.2


class Words:
    """The lowercased words of a batch of texts, each identified by its length and its first and last eight bytes."""

    def __init__(self, texts: pa.Array):
        data, offsets = ragged.from_binary(
            pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
        )
        starts, ends = (
            np.flatnonzero(np.diff(IS_WORD_BYTE[data], prepend=False)).reshape(-1, 2).T
        )
        padded = np.pad(data, 8)
        self.per_text = np.diff(np.searchsorted(starts, offsets))
        self.scales = np.maximum(self.per_text, MIN_WORDS) ** -0.5
        lengths = (ends - starts).astype(np.uint64)
        word_mask = ~np.uint64(0) >> (64 - 8 * np.minimum(lengths, 8))
        prefixes = (
            np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[starts + 8]
            & word_mask
        )
        suffixes = (
            np.ndarray(len(padded) - 7, ">u8", padded, strides=1)[ends] & word_mask
        )
        encoded = pa.array(
            ragged.splitmix64(ragged.splitmix64(prefixes + lengths) + suffixes)
        ).dictionary_encode()
        self.tokens = encoded.indices.to_numpy()
        self._whole = encoded.dictionary.to_numpy()
        word_positions = np.empty(len(self._whole), np.int64)
        word_positions[self.tokens] = np.arange(len(self.tokens))
        self._ends = prefixes[word_positions], suffixes[word_positions]

    def features(self) -> np.ndarray:
        """Return one row of feature hashes per distinct word: the whole word, its prefixes and its suffixes."""
        columns = [self._whole]
        for side, affix_bytes in enumerate(self._ends):
            for length in AFFIX_BYTE_LENGTHS:
                salt = ragged.splitmix64(np.array([2 * length + side], np.uint64))
                columns.append(
                    ragged.splitmix64((affix_bytes << 64 - 8 * length) + salt)
                )
        return np.stack(columns, axis=1).view(np.int64)

    def places(self, features: np.ndarray) -> np.ndarray:
        """Map each hash from `self.features()` to its index in `features`, or to `len(features)` if it is missing."""
        hashes = self.features()
        return (
            pc.index_in(hashes.ravel(), pa.array(features))
            .fill_null(len(features))
            .to_numpy()
            .reshape(hashes.shape)
        )

    def values(
        self, places: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse COO arrays (text index, feature index, value) for feature indices below `count`."""
        token_features = places[self.tokens]
        keys = np.sort(
            (ragged.sizes_to_row_ids(self.per_text)[:, None] << 32 | token_features)[
                token_features < count
            ]
        )
        starts, occurrences = ragged.find_runs(keys)
        text_indices = keys[starts] >> 32
        return (
            text_indices,
            keys[starts] & 0xFFFFFFFF,
            occurrences * self.scales[text_indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected feature hashes, their weights, and the bias (the log odds of a text with none of the features)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text. The input must not contain nulls."""
        words = Words(texts)
        word_weights = np.append(self.weights, 0.0)[words.places(self.features)].sum(
            axis=1
        )
        return pa.array(
            _sigmoid(
                self.bias
                + ragged.segment_sum(word_weights[words.tokens], words.per_text)
                * words.scales
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level `score` from 0 to 1. Null and empty texts get the model's minimum score."""
        return docs.withColumn("score", self._score(docs))

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, with the schema unchanged."""
        return docs.filter(self._score(docs) < threshold)

    def _score(self, docs: DataFrame) -> Column:
        ship_library(docs.sparkSession)
        return map_texts("text", self.predict, "double")


def train(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 4000,
    max_unlabelled: int = 12000,
    sparsity: float = 2e-5,
) -> ToxicityModel:
    """Train with the documents whose `doc_id` is in `toxic_ids` as positives. `prior` is the toxic fraction of `docs`.

    Samples up to `max_toxic` positives and up to `max_unlabelled` of all documents by id hash, then fits on every
    feature that indicates toxicity in the sample, with no cap on the feature count. Texts are deduplicated and rows
    with a null id are ignored. With no toxic examples, or with a prior of 0, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be between 0 and 1")
    ship_library(docs.sparkSession)
    ids = docs.select("doc_id").filter(isnotnull("doc_id")).distinct()
    positive_ids = ids.join(
        toxic_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_ids = _sample_ids(positive_ids, max_toxic, is_toxic=True).unionByName(
        _sample_ids(ids, max_unlabelled, is_toxic=False)
    )
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select("doc_id", null_as_empty("text").alias("text")).join(
            broadcast(sampled_ids), "doc_id"
        )
        class_counts = array(count_if("is_toxic"), count_if(~col("is_toxic")))
        sample, (num_toxic, num_unlabelled) = scratch.stage_measured(
            _deduplicate_texts(texts), class_counts
        )
        if not (num_toxic and num_unlabelled and prior):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        features = _screen_features(sample, num_toxic, num_unlabelled, prior)
        examples = TrainingExamples.of(sample, features)
    weights, bias = minimize_risk(examples, prior, sparsity)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _sample_ids(ids: DataFrame, max_rows: int, is_toxic: bool) -> DataFrame:
    sampled_ids = ids.orderBy(xxhash64("doc_id", lit(is_toxic)), "doc_id").limit(
        max_rows
    )
    return sampled_ids.withColumn("is_toxic", lit(is_toxic))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Keep one text per id, deduplicate the toxic and unlabelled sets separately, and add a text hash as `digest`."""
    one_per_id = texts.groupBy("is_toxic", "doc_id").agg(F.min("text").alias("text"))
    return (
        one_per_id.select("is_toxic", "text")
        .distinct()
        .withColumn("digest", xxhash64("text"))
    )


def _screen_features(
    sample: DataFrame, num_toxic: int, num_unlabelled: int, prior: float
) -> np.ndarray:
    """Return the features whose weight would reduce the risk (`gain` > 0). Training makes the final selection."""

    def compute_chunk_gains(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(chunk["text"])
        hashes = words.features()
        encoded = pa.array(hashes.ravel()).dictionary_encode()
        text_indices, feature_indices, values = words.values(
            encoded.indices.to_numpy().reshape(hashes.shape), len(encoded.dictionary)
        )
        gains = (
            values
            * np.where(chunk["is_toxic"], 2 * prior / num_toxic, -1 / num_unlabelled)[
                text_indices
            ]
        )
        return encoded.dictionary.to_numpy(), np.bincount(
            feature_indices, gains
        ).astype(np.float32)

    def aggregate_gains(batch: pa.RecordBatch) -> pa.RecordBatch:
        clear_model_caches()
        partial_gains = (
            compute_chunk_gains(batch[chunk_slice])
            for chunk_slice in iter_text_chunk_slices(batch["text"], SCREENING_BYTES)
        )
        features, gains = map(np.concatenate, zip(*partial_gains))
        release_memory()
        order = np.argsort(features)
        starts = np.flatnonzero(ragged.mark_run_starts(features[order]))
        return pa.record_batch(
            {
                "feature": features[order[starts]],
                "gain": np.add.reduceat(gains[order], starts),
            }
        )

    def compute_partition_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                aggregate_gains(batch[chunk_slice])
                for chunk_slice in iter_text_chunk_slices(
                    batch["text"], 8 * SCREENING_BYTES
                )
            )

    feature_gains = sample.select("is_toxic", "text").mapInArrow(
        compute_partition_gains, "feature long, gain float"
    )
    candidates = (
        feature_gains.groupBy("feature")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain > 0")
    )
    return np.sort(candidates.select("feature").toArrow()["feature"].to_numpy())


@dataclass(frozen=True)
class TrainingExamples:
    """A sparse COO feature matrix with one row per example, and a mask of the rows labelled toxic."""

    is_toxic: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, sample: DataFrame, features: np.ndarray) -> Self:
        """Compute feature values on the executors and collect them in an order independent of partitioning."""

        def featurize(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            row_indices, feature_indices, values = words.values(
                words.places(features), len(features)
            )
            entries = pa.StructArray.from_arrays(
                [pa.array(feature_indices), pa.array(values)], ["place", "value"]
            )
            return ragged.to_list_array(
                entries, np.bincount(row_indices, minlength=len(texts))
            )

        vector_col = map_texts(
            "text",
            featurize,
            "array<struct<place: long, value: double>>",
            SCREENING_BYTES,
        )
        table = sample.select("is_toxic", "digest", vector_col.alias("cells")).toArrow()
        table = table.sort_by([("is_toxic", "ascending"), ("digest", "ascending")])
        vectors = table["cells"].combine_chunks()
        feature_indices, values = (
            field.to_numpy() for field in vectors.flatten().flatten()
        )
        row_indices = ragged.sizes_to_row_ids(vectors.value_lengths().to_numpy())
        return cls(
            table["is_toxic"].to_numpy(),
            row_indices,
            feature_indices,
            values,
            len(features),
        )


def compute_risk_gradients(
    scores: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each example's log odds.

    The risk is prior * mean(-log(score)) over the toxic examples, plus an estimate of the scores given to clean text.
    A true risk cannot be negative, so while that estimate is, the update only raises it. The log loss keeps the
    gradient of a low-scoring toxic example from vanishing, so rare kinds of toxicity are still learned after common ones.
    """
    toxic_weights = -prior * is_toxic / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() + toxic_weights
    return (
        toxic_weights + clean_weights * scores
        if clean_weights @ scores >= 0
        else -clean_weights * scores
    ) * (1 - scores)


def minimize_risk(
    examples: TrainingExamples, prior: float, sparsity: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with projected Adam, minimizing the risk plus an L1 penalty of strength `sparsity`."""
    parameters = np.zeros(examples.width + 1)
    weights = parameters[:-1]
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, STEPS + 1):
        weighted_sums = np.bincount(
            examples.rows,
            examples.values * weights[examples.columns],
            len(examples.is_toxic),
        )
        scores = _sigmoid(weighted_sums + parameters[-1])
        logit_grads = compute_risk_gradients(scores, examples.is_toxic, prior)
        weight_grads = np.bincount(
            examples.columns,
            examples.values * logit_grads[examples.rows],
            examples.width,
        )
        gradient = np.append(weight_grads + sparsity, logit_grads.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * np.square(gradient)
        parameters -= (
            STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(weights, 0.0, out=weights)
    return weights, float(parameters[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))
