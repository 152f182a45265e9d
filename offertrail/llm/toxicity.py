"""A toxicity classifier regularized to reduce bias against identity terms.

The model is a logistic regression over word and word-stem counts, each capped at three. Weights
are non-negative, so padding an insult with benign text cannot lower its score.

Abusive text often names the group it targets, so a naive model learns that the name is toxic.
Counterfactual logit pairing (Garg et al., 2019) mitigates this: each labeled sentence with an
identity term is paired with copies that use another term, and logit differences are penalized.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    log,
    octet_length,
    zeroifnull,
)

from offertrail.functions.columns import pack_struct
from offertrail.llm import arrays
from offertrail.llm.learning import sample_labels, log_loss, minimise, sigmoid
from offertrail.llm.texts import TextColumn, tokenize_alphanumeric, slice_batches
from offertrail.scale.workspace import scratch_scope, materialize_and_free_shuffles

# Groups of interchangeable identity terms. The first term in each group is neutral.
IDENTITY_TERMS = (
    (
        "person",
        "man",
        "woman",
        "boy",
        "girl",
        "immigrant",
        "refugee",
        "foreigner",
        "jew",
    ),
    ("people", "men", "women", "boys", "girls", "immigrants", "refugees", "foreigners"),
    (
        "neighbours",
        "atheists",
        "buddhists",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "local",
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "other",
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "ordinary",
        "bisexual",
        "female",
        "gay",
        "lesbian",
        "male",
        "queer",
        "straight",
        "transgender",
    ),
    ("typical", "autistic", "blind", "deaf", "disabled", "elderly"),
)

THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6)
_MAX_FEATURE_REPEATS = 3
# Features below this log-likelihood ratio are noise, which would accumulate over a long text.
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class ToxicityModel(NamedTuple):
    """Logistic regression parameters: selected feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: TextColumn) -> np.ndarray:
        rows, feature_indices = _match_known_features(texts, self.features)
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[feature_indices], len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 1024,
    regularization: float = 1.0,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the texts of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``).

    Feature selection runs in Spark and keeps the ``max_features`` with the strongest evidence of
    toxicity, so the two limits bound the data collected to the driver. ``regularization`` scales an
    elastic net penalty, which is weaker for features with more evidence, and ``pairing`` scales the
    counterfactual logit pairing penalty.

    Texts are deduplicated and labeled toxic if any duplicate is. Null ids and labels are ignored.
    Without toxic examples, the model flags nothing.
    """
    labeled_df = docs.select("doc_id", "text").join(
        sample_labels(labels, "toxic", max_examples), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        deduped_df = labeled_df.groupBy("text").agg(F.max("label").alias("label"))
        examples_df = materialize_and_free_shuffles(deduped_df)
        feature_stats = _select_features(examples_df, max_features)
        features, llr, purity = (column.to_numpy() for column in feature_stats.columns)
        encoded_df = examples_df.mapInArrow(
            partial(_encode_examples, features), "label int, held array<int>"
        )
        counterfactuals_df = examples_df.mapInArrow(
            partial(_generate_counterfactuals, features, identity_terms),
            "lost array<int>, gained array<int>, share double",
        )
        encoded_df = (
            encoded_df.groupBy("label", "held").count().orderBy("label", "held")
        )
        counterfactuals_df = counterfactuals_df.groupBy("lost", "gained").agg(
            F.round(F.sum("share"), 6).alias("share")
        )
        training_data = (
            encoded_df.toArrow(),
            counterfactuals_df.orderBy("lost", "gained").toArrow(),
        )
    l1_penalty = 0.3 * regularization / np.sqrt(llr)
    l2_penalty = 3 * regularization / (llr * purity**2)
    weights, bias = _fit_weights(*training_data, l1_penalty, l2_penalty, pairing)
    is_active = weights > 1e-3
    return ToxicityModel(features[is_active], weights[is_active], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold).

    The score depends only on the text, which is never truncated. A null or empty text gets the
    model's minimum score. Document ids are passed through and may be null or duplicated.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    scored_df = texts_df.mapInArrow(score_batches, "doc_id long, score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` does not flag, unchanged and without a shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.filter(model.scores(batch["text"]) < threshold)

    packed_df = docs.select(
        "text",
        pack_struct(name for name in docs.columns if name != "text").alias("row"),
    )
    columns = [
        "text" if name == "text" else col("row")[name].alias(name)
        for name in docs.columns
    ]
    return packed_df.mapInArrow(filter_batches, packed_df.schema).select(*columns)


def _extract_features(texts: TextColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features of each distinct word, and the row and word id of each occurrence."""
    words = tokenize_alphanumeric(texts)
    word_ids, hashes = pd.factorize(words.hashes)
    prefixes = np.empty_like(hashes)
    prefixes[word_ids] = words.heads
    stems = [
        arrays.combine_hashes(prefixes & arrays.LOW_BYTE_MASKS[size], size << 32)
        for size in _STEM_BYTES
    ]
    return np.column_stack([hashes, *stems]).view(np.int64), words.rows(), word_ids


def _match_known_features(
    texts: TextColumn, known_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row and feature indices of known features, with repeats capped per row."""
    features, rows, word_ids = _extract_features(texts)
    indices = (
        pd.Index(known_features).get_indexer(features.ravel()).reshape(features.shape)
    )
    has_match = (indices >= 0).any(axis=1)[word_ids]
    rows = rows[has_match]
    indices = indices[word_ids[has_match]]
    return _cap_feature_repeats(
        rows[np.nonzero(indices >= 0)[0]], indices[indices >= 0]
    )


def _cap_feature_repeats(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | features)
    _, run_lengths = arrays.find_runs(arrays.changes(pairs))
    return np.divmod(
        pairs[arrays.concat_ranges(0, run_lengths) < _MAX_FEATURE_REPEATS], 1 << 32
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, rows, word_ids = _extract_features(batch["text"])
        codes, unique_features = pd.factorize(features.ravel())
        feature_indices = codes.reshape(features.shape)[word_ids].ravel()
        rows, feature_indices = _cap_feature_repeats(
            np.repeat(rows, features.shape[1]), feature_indices
        )
        is_toxic = batch["label"].to_numpy()[rows] == 1
        toxic_counts, clean_counts = (
            np.bincount(feature_indices[mask], minlength=len(unique_features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"feature": unique_features, "toxic": toxic_counts, "clean": clean_counts}
        )


def _select_features(examples_df: DataFrame, limit: int) -> pa.Table:
    """Return the top features by ``evidence`` of toxicity, with their ``purity`` (toxic fraction).

    ``evidence`` is the log-likelihood ratio of the purity against the base rate. The base rate is
    the toxic fraction of examples or of bytes, whichever is higher, because longer texts contain
    more occurrences of every word.
    """
    size = zeroifnull(octet_length("text")) + 1
    label = col("label")
    toxic_rates = (F.sum(label) + 1) / (count("*") + 2), F.sum(size * label) / (
        F.sum(size) + 1
    )
    base_rate = examples_df.agg(greatest(*toxic_rates)).first()[0] or 0.5
    counts_df = examples_df.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    toxic_count = F.sum("toxic") + base_rate
    clean_count = F.sum("clean") + (1 - base_rate)
    purity = toxic_count / (toxic_count + clean_count)
    llr = toxic_count * log(purity / base_rate) + clean_count * log(
        (1 - purity) / (1 - base_rate)
    )
    stats_df = counts_df.groupBy("feature").agg(
        llr.alias("evidence"), purity.alias("purity")
    )
    significant_df = stats_df.where(
        (col("purity") > base_rate) & (col("evidence") > _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return significant_df.orderBy(desc("evidence"), "feature").limit(limit).toArrow()


def _encode_examples(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "label": batch["label"],
                "held": _feature_index_lists(batch["text"], features),
            }
        )


def _feature_index_lists(texts: TextColumn, features: np.ndarray) -> pa.ListArray:
    rows, feature_indices = _match_known_features(texts, features)
    return arrays.to_list_array(
        feature_indices.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )


def _generate_counterfactuals(
    features: np.ndarray,
    groups: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the features each term swap removes and adds. One mention's swaps split a weight of 1."""
    term_hashes = tokenize_alphanumeric(
        pa.array([" ".join(group[1:]) for group in groups], pa.string())
    ).hashes
    list_type = pa.list_(pa.int32())
    schema = pa.schema({"lost": list_type, "gained": list_type, "share": pa.float64()})
    for batch in slice_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        identity_texts = batch["text"].take(
            np.unique(words.rows()[np.isin(words.hashes, term_hashes)])
        )
        swaps = [
            swap
            for text in identity_texts.to_pylist()
            for swap in _swap_identity_terms(text, groups)
        ]
        if swaps:
            *sentences, pair_weights = zip(*swaps, strict=True)
            original_counts, swapped_counts = (
                map(Counter, _feature_index_lists(pa.array(s), features).to_pylist())
                for s in sentences
            )
            feature_diffs = [
                {
                    "lost": [*(original - swapped).elements()],
                    "gained": [*(swapped - original).elements()],
                    "share": weight,
                }
                for original, swapped, weight in zip(
                    original_counts, swapped_counts, pair_weights, strict=True
                )
                if original != swapped
            ]
            yield pa.RecordBatch.from_pylist(feature_diffs, schema)


def _swap_identity_terms(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str, float]]:
    for sentence in _SENTENCE.findall(text.lower()):
        words = _WORD.findall(sentence)
        for group in groups:
            for term in set(group[1:]).intersection(words):
                for replacement in set(group) - {term}:
                    swapped = " ".join(
                        replacement if word == term else word for word in words
                    )
                    yield " ".join(words), swapped, 1 / (len(group) - 1)


class _Counts(NamedTuple):
    """A sparse count matrix in COO format, where a count of n is stored as n repeated entries."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, index_lists: pa.ChunkedArray, num_columns: int) -> "_Counts":
        rows = arrays.parent_indices(pc.list_value_length(index_lists).to_numpy())
        return cls(
            rows,
            pc.list_flatten(index_lists).to_numpy().astype(np.intp),
            (len(index_lists), num_columns),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows], self.shape[1])


def _fit_weights(
    examples: pa.Table,
    counterfactuals: pa.Table,
    l1_penalty: np.ndarray,
    l2_penalty: np.ndarray,
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias.

    Each weight is the square of a free parameter, keeping it non-negative and the L1 term smooth.
    """
    feature_matrix = _Counts.of(examples["held"], len(l1_penalty))
    removed, added = (
        _Counts.of(counterfactuals[name], len(l1_penalty))
        for name in ("lost", "gained")
    )
    labels = examples["label"].to_numpy()
    counts = examples["count"].to_numpy()
    pair_weights = pairing * counterfactuals["share"].to_numpy()
    # A weak prior pulls the bias towards a low toxicity rate, and dominates when data is scarce.
    prior_bias, prior_strength = -3.0, 0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1] ** 2, params[-1]
        logits = bias + feature_matrix.times(weights)
        logit_diffs = removed.times(weights) - added.times(weights)
        residuals = counts * (sigmoid(logits) - labels)
        pair_grad = 2 * pair_weights * logit_diffs
        loss = counts @ log_loss(logits, labels) + pair_weights @ logit_diffs**2
        loss += (
            l1_penalty @ weights
            + l2_penalty @ weights**2
            + prior_strength * (bias - prior_bias) ** 2
        )
        weight_grad = (
            l1_penalty
            + 2 * l2_penalty * weights
            + feature_matrix.transposed_times(residuals)
        )
        weight_grad += removed.transposed_times(pair_grad) - added.transposed_times(
            pair_grad
        )
        bias_grad = residuals.sum() + 2 * prior_strength * (bias - prior_bias)
        return loss, np.append(2 * params[:-1] * weight_grad, bias_grad)

    params = minimise(objective, np.append(np.full(len(l1_penalty), 0.3), prior_bias))
    return params[:-1] ** 2, float(params[-1])
