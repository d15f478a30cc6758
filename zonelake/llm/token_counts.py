"""Count tokens under a unigram language model without materializing the tokens.

The best segmentation of a word's prefix does not depend on the characters after it. The distinct
pre-tokens of many documents are therefore inserted into a trie, and each node's forward score is
computed once for all words that share that prefix. A document's count is the sum of the counts at
its words' terminal nodes. Each task builds its own tries, so no shuffle is needed.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from zonelake.llm.batches import map_texts, lengths_to_offsets
from zonelake.llm.unigram import Vocabulary, WordTrie, count_tokens_per_word

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

TRIE_BYTES = 4 << 20

_COUNTS_SCHEMA = "doc_id bigint, n_pretokens bigint, n_tokens bigint"


def count_tokens(
    documents: DataFrame, model_file: str, *, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` per input row, excluding special tokens.

    ``model_file`` is a SentencePiece model. For a unigram model with byte fallback, the counts
    match the model's encoder. A BPE model is treated as a unigram model (see
    :func:`get_piece_scores`), so its counts are approximate. An out-of-vocabulary character counts
    as one token per byte with byte fallback, and as a single token otherwise.

    Texts are never truncated; null or empty text has 0 tokens. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output. Each task starts a new
    trie after ``trie_bytes`` of text, which bounds memory use without affecting the counts.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    return map_texts(
        documents,
        _count_batch_tokens,
        _COUNTS_SCHEMA,
        slice_bytes=trie_bytes,
        model=model,
    )


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return each non-special piece's log-probability, with ``SPACE_MARK`` replaced by a space.

    BPE models store integer merge ranks instead of log-probabilities. Their pieces are ordered by
    frequency, so probabilities are estimated from that order using Zipf's law.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    pieces = (piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(ids))
    return dict(zip(pieces, scores.tolist()))


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, without copying the data.

    Return the flattened pre-tokens and the index of each text's first pre-token.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
    vocabulary = Vocabulary(get_piece_scores(processor), byte_fallback)
    for batch in batches:
        normalized = pa.array(
            map(processor.normalize, batch["text"].to_pylist()), pa.string()
        )
        words, doc_offsets = pretokenize(
            pc.replace_substring(normalized, SPACE_MARK, " ")
        )
        words = words.dictionary_encode()
        counts = count_tokens_per_word(WordTrie(words.dictionary), vocabulary)[
            words.indices.to_numpy()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_pretokens": np.diff(doc_offsets),
                "n_tokens": np.diff(lengths_to_offsets(counts)[doc_offsets]),
            }
        )
