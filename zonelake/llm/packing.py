"""Pack documents into training sequences by concatenating and chunking.

The first pass tokenises each document and records its offset within its partition. Prefix sums of
the partition totals convert these to offsets in a global token stream, which the second pass splits
into fixed-length sequences. No tokens are shuffled, and only the final sequence can be short.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.batches import to_binary_array, map_texts, lengths_to_offsets
from zonelake.llm.encoder import Encoder
from zonelake.llm.expressions import let
from zonelake.workspace import save

SEQUENCE_LENGTH = 2048

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_TOKENISED_SCHEMA = (
    "doc_id bigint, ids binary, doc_tokens bigint, part int, part_offset bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per chunk.

    The columns are ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and the chunk's ``ids``. Documents
    are concatenated in input order, each terminated by ``end_id``. ``tokenizer_path`` points to
    the JSON file of a ``tokenizers`` model.

    A null or empty text produces only ``end_id``, and a long one spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    sc = documents.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    # Materialize so that offsets stay valid even if a retried task would read rows in another order.
    tokenised = save(
        map_texts(
            documents,
            _tokenise,
            _TOKENISED_SCHEMA,
            definition=definition,
            end_id=end_id,
        )
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = tokenised.groupBy("part").agg(
        F.zeroifnull(F.sum(F.sum("doc_tokens")).over(preceding_window)).alias(
            "part_start"
        )
    )
    # The broadcast holds two numbers per first-pass task, so it costs less than scheduling them did.
    with_offsets = tokenised.join(F.broadcast(partition_offsets), "part")
    doc_start = F.col("part_start") + F.col("part_offset")
    chunks = let(
        F.col("ids"),
        lambda ids: _split_at_sequence_boundaries(ids, doc_start, sequence_length),
    )
    return with_offsets.select("doc_id", "doc_tokens", F.inline(chunks)).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``ids`` and chunk ``boundaries`` for each sequence.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    pad_hex = F.lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))).alias(
            "ids"
        ),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _split_at_sequence_boundaries(
    ids: Column, doc_start: Column, sequence_length: int
) -> Column:
    """Split a document starting at global offset ``doc_start`` into one chunk per sequence."""
    doc_end = doc_start + F.col("doc_tokens")

    def build_chunk(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        chunk_start = F.greatest(doc_start, sequence_start)
        start = chunk_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
        token_ids = ids.substr(
            (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (chunk_start - sequence_start).alias("offset"),
            token_ids.alias("ids"),
        )

    sequence_bounds = [
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    ]
    return F.transform(F.sequence(*sequence_bounds), build_chunk)


def _tokenise(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, batch_offset = None, 0
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        encoded = [encoder.encode(text) for text in batch["text"].to_pylist()]
        offsets = lengths_to_offsets([len(token_ids) for token_ids in encoded])
        ids = np.insert(np.concatenate(encoded, dtype=ID_TYPE), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(ids, offsets),
                "doc_tokens": np.diff(offsets),
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "part_offset": batch_offset + offsets[:-1],
            }
        )
        batch_offset += offsets[-1]
