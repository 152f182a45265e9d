"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

Two logistic regression models are trained on different feature views of a document. The content
view covers character and word frequencies and repetition. The metadata view covers only source,
language, size and layout. In each round, each model scores all unlabelled documents and adds its
most confident predictions to the other model's training set as pseudo-labels. Both models are
calibrated on held-out labelled documents, and a final model combines their scores.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    row_number,
    struct,
    xxhash64,
)

from offertrail.llm import arrays
from offertrail.llm.learning import sample_labels, log_loss, minimise, sigmoid
from offertrail.llm.texts import TextColumn, Texts, slice_batches, tokenize_whitespace
from offertrail.scale.workspace import (
    checkpoint,
    scratch_scope,
    materialize_and_free_shuffles,
)

FEATURE_VIEWS = ("content", "metadata")

_HASH_BUCKETS = 256
_VIEW_DIMENSIONS = {"content": 256 + _HASH_BUCKETS + 2, "metadata": _HASH_BUCKETS}
_L2_PENALTIES = {"content": 0.01, "metadata": 1.0}
_VIEW_SCHEMA = "doc_id long, key long, content binary, metadata binary"
# One in this many labelled documents is held out of training and used for calibration.
_CALIBRATION_STRIDE = 4
_PSEUDO_LABEL_WEIGHT = 0.2


def default_metadata_features() -> list[Column]:
    """Return the default features: source, language, and binned size, line and word length."""
    text_bytes = octet_length("text")

    def mean_length(separator: str) -> Column:
        return text_bytes / (
            text_bytes - octet_length(replace("text", lit(separator))) + 1
        )

    return [
        col("source"),
        col("lang"),
        floor(log2("n_chars")),
        floor(2 * log2(mean_length("\n"))),
        floor(8 * log2(mean_length(" "))),
    ]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] | None = None,
    rounds: int = 3,
    per_round: int = 200,
    confidence: float = 0.9,
    max_examples: int = 20_000,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``: 1 for good) and score all documents.

    Training uses at most ``max_examples`` labelled documents and treats the rest as unlabelled.
    In each of the ``rounds``, a view pseudo-labels at most ``per_round`` documents per class for
    the other view, provided their calibrated probability reaches ``confidence``. ``metadata``
    lists the metadata view's categorical columns and defaults to ``default_metadata_features``.

    Returns one row per input row: ``doc_id``, the calibrated ``content_score`` and
    ``metadata_score``, their combined ``score`` and ``keep`` (``score >= 0.5``). Null text is
    treated as empty, and null metadata as its own category. Training examples are deduplicated by
    text, and null ids and labels are ignored in training. With no labels, all scores are 0.5 and
    every document is kept.
    """
    with scratch_scope(docs.sparkSession):
        features_df = _extract_feature_views(
            docs, default_metadata_features() if metadata is None else metadata
        )
        features_df = materialize_and_free_shuffles(
            features_df.join(
                sample_labels(labels, "quality", max_examples), "doc_id", "left"
            )
        )
        labelled = _deduplicate_examples(
            features_df.where(isnotnull("label")), max_examples
        )
        is_calibration = labelled["key"].to_numpy() % _CALIBRATION_STRIDE == 0
        calibration_set = labelled.filter(is_calibration)
        train_set = labelled.filter(~is_calibration)

        pseudo_labelled = dict.fromkeys(FEATURE_VIEWS, train_set.slice(0, 0))
        models = {
            view: _fit_view(view, train_set, pseudo_labelled[view], calibration_set)
            for view in FEATURE_VIEWS
        }
        for _ in range(rounds):
            used_keys = np.concatenate(
                [
                    rows["key"].to_numpy()
                    for rows in (labelled, *pseudo_labelled.values())
                ]
            )
            selected = _select_pseudo_labels(
                features_df.where(isnull("label")),
                models,
                used_keys,
                per_round,
                confidence,
            )
            if not len(selected):
                break
            for view in FEATURE_VIEWS:
                new_examples = selected.filter(pc.field("teacher") != view).select(
                    train_set.column_names
                )
                pseudo_labelled[view] = pa.concat_tables(
                    [pseudo_labelled[view], new_examples.cast(train_set.schema)]
                )
                models[view] = _fit_view(
                    view, train_set, pseudo_labelled[view], calibration_set
                )

        combined = _calibrate(
            _predict_view_logits(models, calibration_set), calibration_set, [0.5, 0.5]
        )
        scored_df = features_df.mapInArrow(
            partial(_score_batches, models, combined),
            "doc_id long, content_score double, metadata_score double, score double",
        )
        return checkpoint(scored_df).withColumn("keep", col("score") >= 0.5)


class _LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", features, self.weights) + self.bias


def _extract_feature_views(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    """Extract both views, quantized to one byte per feature, so the text is scanned only once."""
    categories = [
        pmod(xxhash64(lit(index), column), lit(_HASH_BUCKETS))
        for index, column in enumerate(metadata)
    ]
    input_df = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("key"),
        "text",
        array(*categories).cast("array<int>").alias("categories"),
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20):
            multi_hot = np.zeros((len(batch), _HASH_BUCKETS))
            bucket_ids = batch["categories"]
            multi_hot[
                bucket_ids.value_parent_indices().to_numpy(),
                bucket_ids.flatten().to_numpy(),
            ] = 1
            views = [
                _quantize_features(_content_features(batch["text"])),
                _quantize_features(multi_hot),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["key"], *views],
                ["doc_id", "key", *FEATURE_VIEWS],
            )

    return input_df.mapInArrow(featurize_batches, _VIEW_SCHEMA)


def _content_features(column: TextColumn) -> np.ndarray:
    """Return square-root frequencies of bytes, hashed words, distinct words and adjacent repeats."""
    texts = Texts.of(column)
    words = tokenize_whitespace(column)
    num_rows = len(column)
    rows = words.rows()
    word_ids = pd.factorize(words.hashes)[0]

    def compute_frequencies(
        row_ids: np.ndarray, values: np.ndarray | int, num_bins: int, totals: np.ndarray
    ):
        counts = np.bincount(row_ids * num_bins + values, minlength=num_rows * num_bins)
        return counts.reshape(num_rows, num_bins) / np.maximum(totals, 1)[:, None]

    buckets = (words.hashes % np.uint64(_HASH_BUCKETS)).astype(np.int64)
    is_adjacent_repeat = ~(arrays.changes(word_ids) | arrays.changes(rows))
    feature_groups = [
        compute_frequencies(
            arrays.parent_indices(texts.lengths), texts.data, 256, texts.lengths
        ),
        compute_frequencies(rows, buckets, _HASH_BUCKETS, words.counts),
        compute_frequencies(
            arrays.distinct_pairs(rows, word_ids)[0], 0, 1, words.counts
        ),
        compute_frequencies(rows[is_adjacent_repeat], 0, 1, words.counts),
    ]
    return np.sqrt(np.hstack(feature_groups))


def _quantize_features(features: np.ndarray) -> pa.BinaryArray:
    codes = np.rint(255 * features).astype(np.uint8)
    return Texts(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]).to_arrow()


def _feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return Texts.of(rows[view]).data.reshape(-1, _VIEW_DIMENSIONS[view]) / np.float32(
        255
    )


def _predict_view_logits(
    models: dict[str, _LinearModel], rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return np.column_stack(
        [models[view].logits(_feature_matrix(rows, view)) for view in FEATURE_VIEWS]
    )


def _deduplicate_examples(labelled_df: DataFrame, limit: int) -> pa.Table:
    deduplicated_df = labelled_df.groupBy("key").agg(
        F.max(struct("label", *FEATURE_VIEWS)).alias("example")
    )
    return (
        deduplicated_df.select("key", "example.*").orderBy("key").limit(limit).toArrow()
    )


def _fit_view(
    view: str, train_set: pa.Table, pseudo_labelled: pa.Table, calibration_set: pa.Table
) -> _LinearModel:
    """Fit one view's model on true labels and pseudo-labels, then calibrate its logits."""
    examples = pa.concat_tables([train_set, pseudo_labelled])
    sample_weights = np.repeat(
        [1, _PSEUDO_LABEL_WEIGHT], [len(train_set), len(pseudo_labelled)]
    )
    features = _feature_matrix(examples, view)
    labels = examples["label"].to_numpy()
    base_model = _fit_logistic_regression(
        features,
        labels,
        sample_weights,
        _L2_PENALTIES[view],
        np.zeros(_VIEW_DIMENSIONS[view]),
    )
    (scale,), shift = _calibrate(
        base_model.logits(_feature_matrix(calibration_set, view))[:, None],
        calibration_set,
        [1],
    )
    return _LinearModel(scale * base_model.weights, scale * base_model.bias + shift)


def _calibrate(
    logits: np.ndarray, calibration_set: pa.Table, prior_weights: Sequence[float]
) -> _LinearModel:
    """Fit Platt scaling. With few examples, the weights stay close to ``prior_weights``."""
    labels = calibration_set["label"].to_numpy()
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(labels == 0)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return _fit_logistic_regression(
        logits, targets, np.ones(len(labels)), 1.0, np.array(prior_weights, float)
    )


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
    prior_weights: np.ndarray,
) -> _LinearModel:
    """Fit a logistic regression, L2-regularized towards ``prior_weights`` and a bias of 0."""
    prior_params = np.append(prior_weights, 0.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (features @ params[:-1].astype(features.dtype)).astype(float) + params[
            -1
        ]
        errors = sample_weights * (sigmoid(logits) - targets)
        deviation = params - prior_params
        gradient = np.append(errors.astype(features.dtype) @ features, errors.sum())
        loss = (
            sample_weights @ log_loss(logits, targets)
            + l2_penalty * deviation @ deviation
        )
        return loss, gradient + 2 * l2_penalty * deviation

    params = minimise(objective, prior_params, tolerance=1e-5)
    return _LinearModel(params[:-1], float(params[-1]))


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, _LinearModel],
    used_keys: np.ndarray,
    limit: int,
    confidence: float,
) -> pa.Table:
    """Select the top ``limit`` unused texts by confidence for each view and class."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            is_unused = ~np.isin(keys, used_keys)
            for view, logits in zip(
                FEATURE_VIEWS, _predict_view_logits(models, batch).T, strict=True
            ):
                for label, margins in enumerate((-logits, logits)):
                    confident = np.flatnonzero(
                        is_unused & (sigmoid(margins) >= confidence)
                    )
                    ranked = confident[
                        np.lexsort((keys[confident], -margins[confident]))
                    ]
                    top_indices = ranked[
                        np.isin(keys[ranked], pd.unique(keys[ranked])[:limit])
                    ]
                    rows = batch.select(["key", *FEATURE_VIEWS]).take(top_indices)
                    rows = rows.append_column(
                        "teacher", pa.repeat(view, len(top_indices))
                    )
                    rows = rows.append_column(
                        "label", pa.array(np.full(len(top_indices), label, np.int32))
                    )
                    yield rows.append_column("margin", pa.array(margins[top_indices]))

    schema = "key long, content binary, metadata binary, teacher string, label int, margin double"
    grouped_candidates = unlabelled_df.mapInArrow(select_candidates, schema).groupBy(
        "teacher", "label", "key"
    )
    deduplicated_df = grouped_candidates.agg(
        F.max(struct("margin", *FEATURE_VIEWS)).alias("best")
    )
    # Spark applies the rank limit in each task before the shuffle, so no task gets a whole class.
    rank = row_number().over(
        Window.partitionBy("teacher", "label").orderBy(desc("margin"), "key")
    )
    ranked_df = deduplicated_df.select("teacher", "label", "key", "best.*").withColumn(
        "place", rank
    )
    selected = ranked_df.where(col("place") <= limit).toArrow()
    return selected.sort_by(
        [(name, "ascending") for name in ("teacher", "label", "place")]
    )


def _score_batches(
    models: dict[str, _LinearModel],
    combined: _LinearModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = _predict_view_logits(models, batch)
        scores = [*map(sigmoid, logits.T), sigmoid(combined.logits(logits))]
        column_names = ["doc_id", "content_score", "metadata_score", "score"]
        yield pa.record_batch([batch["doc_id"], *scores], column_names)
