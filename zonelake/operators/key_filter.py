"""Bloom filtering to exclude non-matching rows before a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.workspace import checkpoint, materialize_with_metric, save

MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

_PASSED = "_passed"


class BloomFilter:
    """A Bloom filter over the rows of ``keys_df``, built by aggregation and applied by a join.

    Its size is capped at ``max_words`` 64-bit words, so it is always safe to broadcast. There are
    no false negatives. The false positive rate is about 1 in 200 at ``KEYS_PER_WORD`` keys per word
    and rises as the filter saturates, so an exact check must follow.
    """

    def __init__(self, keys_df: DataFrame, *, max_words: int = MAX_WORDS):
        hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("hash"))
        hashes, n_keys = materialize_with_metric(save, hashes, row_count())
        self._n_words = min(n_keys // KEYS_PER_WORD + 1, max_words)
        word_index, mask = self._place(F.col("hash"))
        self._words = hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )

    def mark(
        self, df: DataFrame, keys: Sequence[str | Column], output_col: str
    ) -> DataFrame:
        """Add a boolean ``output_col`` that is false if the row's key is definitely absent.

        ``keys`` must have the same types as the columns used to build the filter.
        """
        words, condition = self._probe(keys)
        might_contain = words["_word"].isNotNull().alias(output_col)
        return df.join(words, condition, "left").select(df["*"], might_contain)

    def split(
        self, df: DataFrame, keys: Sequence[str | Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``keys``."""
        words, condition = self._probe(keys)
        return df.join(words, condition, "semi"), df.join(words, condition, "anti")

    def _probe(self, keys: Sequence[str | Column]) -> tuple[DataFrame, Column]:
        words = F.broadcast(self._words)
        word_index, mask = self._place(F.xxhash64(*keys))
        missing_bits = mask.bitwiseAND(F.bitwise_not(words["_bits"]))
        return words, (words["_word"] == word_index) & (missing_bits == 0)

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        """Return a key's word index and bitmask. Each bit position uses six bits of the hash."""
        positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
        ]
        one = F.lit(1).cast("long")
        bits = [
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        ]
        word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % self._n_words
        return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class Shortlist:
    """Candidate rows that passed a :class:`BloomFilter`, checkpointed for reuse across joins."""

    likely: DataFrame
    key_filter: BloomFilter
    within: Column

    @classmethod
    def of(cls, df: DataFrame, keys_df: DataFrame, within: Column) -> "Shortlist":
        """Find rows of ``df`` that may match ``keys_df``. True matches must satisfy ``within``."""
        key_filter = BloomFilter(keys_df)
        candidates_df, _ = key_filter.split(df.where(within), keys_df.columns)
        return cls(checkpoint(candidates_df), key_filter, within)

    def where(self, condition: Column) -> "Shortlist":
        """Return a shortlist restricted to the rows that satisfy ``condition``."""
        return replace(self, likely=self.likely.where(condition))

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split the source ``df`` like :meth:`BloomFilter.split`, reusing the stored candidates.

        ``df`` is scanned only for the non-matching rows.
        """
        # Rows outside `within` are not candidates, even if they are Bloom filter false positives.
        is_candidate = F.col(_PASSED) & F.coalesce(self.within, F.lit(False))
        unmatched_df = self.key_filter.mark(df, keys, _PASSED).where(~is_candidate)
        return self.likely.select(df.columns), unmatched_df.drop(_PASSED)
