import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from zonelake.llm.encoder import Encoder
from zonelake.llm.packing import assemble_sequences, pack_documents
from zonelake.llm.queries import PACKING_TOKENIZER, packed_pieces, get_tokenizer_path

END, PAD = 1, 0


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def pack(documents, sequence_length):
    return pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), END, sequence_length
    )


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def assert_contiguous(chunks, sequence_length):
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length


def test_chunks_reconstruct_document_token_ids(spark, encode):
    rng = random.Random(2)
    fragments = [
        " ",
        " ",
        "\n",
        "a",
        "'s",
        "é",
        "7",
        "!",
        " ",
        "　",
        "\x1c",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    chunks = pack(corpus(spark, texts).repartition(5), 64).collect()
    assert_contiguous(chunks, 64)
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(token_ids_by_doc[chunk.doc_id])
        token_ids_by_doc[chunk.doc_id] += decode_token_ids(chunk)
    assert token_ids_by_doc == dict(enumerate(map(encode, texts)))
    assert all(
        chunk.doc_tokens == len(token_ids_by_doc[chunk.doc_id]) for chunk in chunks
    )


def test_chunks_stay_contiguous_when_task_retries_reorder_rows(spark, encode):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    texts = [generate_prose(seed, seed) for seed in range(100)]
    documents = corpus(spark, texts).coalesce(3)
    chunks = pack(
        documents.mapInArrow(reorder_and_fail_first_attempt, documents.schema), 32
    ).collect()
    assert_contiguous(chunks, 32)
    assert sum(chunk.length for chunk in chunks) == sum(
        len(encode(text)) for text in texts
    )


def test_sample_checksums_match_tokenizer_output(
    spark, sample_dir, sample_texts, encode
):
    chunks = packed_pieces(spark, sample_dir).collect()
    token_ids_by_doc = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in sample_texts.items()
    }
    assert_contiguous(chunks, 2048)
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, token_ids_by_doc.values())
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )


@pytest.mark.parametrize(("length", "padding"), [(6, 3), (7, 0)])
def test_assembles_sequences_with_duplicate_rows_and_null_ids(
    spark, encode, length, padding
):
    documents = with_conflicting_columns(
        corpus(spark, ["a b"] * 3, [7, 7, None])
    ).coalesce(1)
    sequences = collect_by_id(
        assemble_sequences(pack(documents, length), PAD, length), "sequence_id"
    )
    assert (
        decode_token_ids(sequences[0]) + decode_token_ids(sequences[1])
        == 3 * encode("a b") + [PAD] * padding
    )
    assert [tuple(boundary) for boundary in sequences[0].boundaries[:2]] == [
        (0, 7, 0, 3),
        (3, 7, 0, 3),
    ]
    assert sequences[1].n_tokens == 9 - length


def test_empty_input(spark):
    assert assemble_sequences(pack(corpus(spark, []), 8), PAD, 8).isEmpty()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_across_unicode_characters(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    for text in (
        "".join(f"{char}'s \n{char}" for char in characters),
        " " * 1_100_000 + "a",
    ):
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
