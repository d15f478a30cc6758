"""Encode text as token ids using a ``tokenizers`` model."""

import json

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class Encoder:
    """Encodes text using a tokenizer's JSON ``definition``, without adding special tokens.

    Plain byte-level BPE models use ``tiktoken``, which produces the same ids four times as fast.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_ranks = _to_tiktoken_encoding(json.loads(definition))
        self._general: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        if self._by_ranks is None:
            return self._encode_generally(text)
        try:
            return self._by_ranks.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex stack overflows on about a million consecutive whitespace characters.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _to_tiktoken_encoding(config: dict) -> Encoding | None:
    """Convert a tokenizer config to a ``tiktoken`` encoding, or return None if unsupported.

    Only plain byte-level BPE models whose token ids follow the merge order are supported.
    """
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = _BYTE_LEVEL.items() <= (config["pre_tokenizer"] or {}).items()
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        return None

    # Printable Latin-1 characters map to their own byte; code points from 256 map to the rest.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    alphabet = [*map(chr, printable), *map(chr, byte_decoder)]
    vocab = model["vocab"]
    merged_tokens = ["".join(parts).replace(" ", "") for parts in model["merges"]]
    if (
        any(vocab[a] >= vocab[b] for a, b in zip(merged_tokens, merged_tokens[1:]))
        or set(alphabet) - vocab.keys()
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in alphabet + merged_tokens
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return Encoding(
        "ranks",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
