"""N-gram language model scoring with stupid backoff (Brants et al., 2007).

A word's score is count(context and word) / count(context) for the longest context it was seen with,
multiplied by ``penalty`` for each context word dropped. The unigram fallback is
(count + 1) / (total words + 1), so an unseen word still has a finite log score.

The plan is relational: explode the documents into n-grams, hash-partition them, aggregate each
partition into a count table, join the n-grams to it and sum per document. Data is shuffled in the
packed format defined in ``blocks``. Counts are never pruned, sampled or broadcast.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from offertrail.llm import arrays
from offertrail.llm.blocks import DocumentBlocks, BlockLayout, unpack_responses
from offertrail.llm.texts import tokenize_alphanumeric

# With a million n-grams in a partition, about one in 300 million has a hash collision.
_KEY_BYTES = 6
# Key of the empty n-gram, whose count is the total number of words in the corpus.
_EMPTY_NGRAM = np.zeros(1, np.uint64)


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    trusted: Column | None = None,
    layout: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Score each document against the n-gram counts of all other documents (leave-one-out).

    Only rows where ``trusted`` is true contribute counts; by default all do. A document's own
    n-grams are subtracted from the counts, as otherwise they would all match and never back off.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_backoffs`` (the number of words
    that backed off), ``log_score`` (the sum of the words' log10 scores) and ``perplexity``. A text
    that is null or has no words gets a score of 0 and a null perplexity. Ids only label the result
    and may be null or duplicated. A duplicate row counts as a separate document, so deduplicate
    before scoring.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            "The order must be at least 1 and the penalty above 0 and at most 1."
        )
    is_counted = lit(True) if trusted is None else coalesce(trusted, lit(False))
    blocks = DocumentBlocks(
        docs.select("doc_id", "text", is_counted.alias("counted")), layout
    )
    counts = blocks.consult(
        partial(_count_block_ngrams, order), {"counts": np.add}, _KEY_BYTES
    )
    scores = blocks.apply_with(
        counts,
        partial(_score_block, order, penalty),
        "doc_id long, n_words long, n_backoffs long, log_score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log_score", "n_words"))
    )


class _Ngrams(NamedTuple):
    """A block exploded into n-grams, sorted by ``keys`` and then by ``rows``.

    ``exists`` is a boolean mask with one row per n-gram length and one column per end position.
    ``origins`` holds each n-gram's index among the mask's true cells, in row-major order.
    """

    keys: np.ndarray
    rows: np.ndarray
    origins: np.ndarray
    exists: np.ndarray
    n_words: np.ndarray


def _explode_ngrams(order: int, block: pa.Table) -> _Ngrams:
    words = tokenize_alphanumeric(block["text"])
    exists = words.places() >= np.arange(order)[:, None]
    hashes = [
        ngram_hashes[mask]
        for ngram_hashes, mask in zip(words.ngrams(order), exists, strict=True)
    ]
    keys, source_indices = arrays.sort_hashes(np.concatenate(hashes) | np.uint64(1))
    rows = np.broadcast_to(words.rows().astype(np.int32), exists.shape)[exists]
    return _Ngrams(keys, rows[source_indices], source_indices, exists, words.counts)


def _count_block_ngrams(order: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _explode_ngrams(order, block)
    is_counted = block["counted"].to_numpy()
    starts = np.flatnonzero(arrays.changes(ngrams.keys))
    counts = np.diff(
        arrays.lengths_to_offsets(is_counted[ngrams.rows])[
            np.append(starts, len(ngrams.keys))
        ]
    )
    total_words = ngrams.n_words[is_counted].sum()
    return np.append(_EMPTY_NGRAM, ngrams.keys[starts]), np.append(total_words, counts)


def _score_block(
    order: int, penalty: float, block: pa.Table, messages: pa.Table
) -> pa.Table:
    ngrams = _explode_ngrams(order, block)
    is_counted = block["counted"].to_numpy()
    totals = unpack_responses(messages)
    is_new_key = arrays.changes(ngrams.keys)
    _, run_lengths = arrays.find_runs(is_new_key | arrays.changes(ngrams.rows))
    in_doc_counts = np.repeat(run_lengths, run_lengths) * is_counted[ngrams.rows]
    other_doc_counts = np.empty(len(in_doc_counts), np.int64)
    other_doc_counts[ngrams.origins] = totals[np.cumsum(is_new_key)] - in_doc_counts
    counts = np.zeros(ngrams.exists.shape, np.int64)
    counts[ngrams.exists] = other_doc_counts

    rows = arrays.parent_indices(ngrams.n_words)
    other_doc_words = totals[0] - ngrams.n_words * is_counted
    scores = (counts[0] + 1) / (other_doc_words[rows] + 1)
    backed_off = np.zeros(len(rows), bool)
    for lower_counts, higher_counts, exists in zip(
        counts, counts[1:], ngrams.exists[1:]
    ):
        unseen = exists & (higher_counts == 0)
        scores[unseen] *= penalty
        np.divide(
            higher_counts,
            np.maximum(np.roll(lower_counts, 1), higher_counts),
            out=scores,
            where=higher_counts > 0,
        )
        backed_off |= unseen
    return pa.table(
        {
            "doc_id": block["doc_id"].cast(pa.int64()),
            "n_words": ngrams.n_words,
            "n_backoffs": np.bincount(rows[backed_off], minlength=len(block)),
            "log_score": np.bincount(rows, np.log10(scores), len(block)).astype(float),
        }
    )
