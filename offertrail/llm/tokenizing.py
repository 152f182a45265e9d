"""SentencePiece encoding and decoding of a corpus, using shortest paths through a ``Transducer``.

The model is compiled once and broadcast; its size scales with the vocabulary, not the corpus. No
shuffle is required.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offertrail.llm.piece_models import parse_model
from offertrail.llm.texts import slice_batches
from offertrail.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is encoded once per slice, so larger slices save work but use more memory.
_SLICE_BYTES = 4 << 20
_DECODE_BATCH_ROWS = 1000


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text exactly. This holds unless the
    model's normalizer changed the text, as all normalizers do for U+2581, the whitespace marker. No
    BOS or EOS id is added. ``model_path`` is a local file and defaults to ``DEFAULT_MODEL`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.

    A null text is treated as empty and has no tokens. Document ids are passed through and may be
    null or duplicated. Ties between equal-cost paths go to the path ending in the longer piece.
    """
    transducer_bc = _broadcast_transducer(docs, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            token_ids = transducer_bc.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                    "round_trip": pc.equal(
                        transducer_bc.value.decode(token_ids),
                        batch["text"].fill_null(""),
                    ),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string. Control ids are skipped, out-of-vocabulary ids decode to
    the unknown piece, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    transducer_bc = _broadcast_transducer(encoded_df, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                text = transducer_bc.value.decode(chunk["token_ids"])
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": text})

    tokens_df = encoded_df.select(col("doc_id").cast("long"), "token_ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")


def _broadcast_transducer(df: DataFrame, model_path: str | None) -> Broadcast:
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model file, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}."
        )
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return df.sparkSession.sparkContext.broadcast(
        _compile_transducer(path.read_bytes())
    )


@lru_cache(maxsize=2)
def _compile_transducer(content: bytes) -> Transducer:
    return Transducer(parse_model(content))
