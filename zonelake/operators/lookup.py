"""Skew-tolerant joins against a lookup table with one row per key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from zonelake.operators.hot_keys import HITS, KeyCounts, find_hot_keys
from zonelake.operators.key_filter import BloomFilter, Shortlist
from zonelake.workspace import checkpoint, materialize_with_metric

_SALT = "_salt"
_WORD_BYTES = 8


class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins.

    If its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to
    avoid a shuffle. Otherwise both sides are shuffled, and each hot key is salted in proportion to
    its share of the rows. Null keys never match unless ``null_safe`` is set.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, null_safe: bool = False
    ):
        row_bytes = sum(
            _estimate_bytes(F.col(field.name), field.dataType) for field in table.schema
        )
        self.table, n_bytes = materialize_with_metric(
            checkpoint, table, F.sum(F.lit(0) + row_bytes)
        )
        self.is_empty = n_bytes is None
        self.is_small = (n_bytes or 0) <= _get_broadcast_threshold(table.sparkSession)
        self._keys = list(keys)
        self._null_safe = null_safe

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        identity: Sequence[str] | None = None,
        counts: KeyCounts | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on its keys with a left, inner, semi or anti join.

        ``identity`` lists columns that uniquely identify rows and defaults to all columns. For a
        large table, ``df`` is first counted and sampled to detect skew, unless ``identity`` shows
        that the join keys are unique. If ``df`` is expensive to compute, materialize it beforehand
        or pass key ``counts`` computed from it or from a superset of its rows.
        """
        if how not in ("left", "inner", "semi", "anti"):
            raise ValueError(f"a lookup cannot do a {how} join")
        keys = self._keys
        identity = identity or df.columns
        if self.is_small:
            return self._join(df, F.broadcast(self.table), keys, how)
        is_unique = set(identity) <= set(keys)
        hot_keys = (
            None if is_unique else find_hot_keys(df, keys, identity, counts=counts)
        )
        if hot_keys is None:
            return self._join(df, self.table.hint("merge"), keys, how)

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            # Use a null-safe join because null keys can be hot and need salting too.
            joined_df = join_null_safe(
                input_df, F.broadcast(hot_keys.table), keys, "left"
            )
            return joined_df.select(*input_df.columns, salt.alias(_SALT))

        n_salts = F.coalesce(HITS, F.lit(1))
        salted_df = add_salt(df, F.pmod(F.xxhash64(*identity), n_salts))
        replicated_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return self._join(
            salted_df, replicated_df.hint("merge"), [*keys, _SALT], how
        ).drop(_SALT)

    def join_few(
        self, df: DataFrame, how: str, shortlist: Shortlist | None = None
    ) -> DataFrame:
        """Run a :meth:`join` optimized for wide rows with unique keys and few matches.

        If the table is too large to broadcast, a Bloom filter keeps most non-matching rows out of
        the shuffle. A ``shortlist`` of ``df`` that covers all of the table's keys saves one scan.
        """
        if self.is_small:
            return self.join(df, how)
        prefilter = shortlist or BloomFilter(self.table.select(self._keys))
        candidates_df, unmatched_df = prefilter.split(df, self._keys)
        joined_df = self.join(candidates_df, how, identity=self._keys)
        if how in ("inner", "semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _join(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._null_safe:
            return join_null_safe(left, right, keys, how)
        return left.join(right, keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def cross_join_single_row(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a DataFrame with at most one row, such as a grand total, to every row."""
    subquery = single_row_df.select(F.struct("*")).scalar()
    return df.withColumn("_single", subquery).select(*df.columns, "_single.*")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size of a value in an uncompressed row, in bytes."""
    if isinstance(data_type, StructType):
        return 2 * _WORD_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(2 * _WORD_BYTES).cast("long"),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    else:
        return 3 * _WORD_BYTES if isinstance(data_type, DecimalType) else _WORD_BYTES
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _WORD_BYTES
