"""Remove boilerplate lines that appear in many documents, such as menus and footers.

Distinct line hashes are partitioned into shards. In each shard, a minimal perfect hash function
indexes arrays of fingerprints and document counts, using about six bytes per line in total.
Documents probe these arrays, so line text is never shuffled or used as a join key.

Each line's 128-bit hash is split in two: ``route`` selects the shard and provides the 32-bit
fingerprint, and ``key`` is the input to the shard's perfect hash function.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from zonelake.functions import row_count
from zonelake.llm.batches import (
    map_texts,
    lengths_to_offsets,
    mark_run_starts,
    slice_batches,
    sanitized_text,
)
from zonelake.llm.corpus import doc_id, null_to_empty, unpack_row, pack_row
from zonelake.llm.perfect_hash import PerfectHash
from zonelake.operators.lookup import Lookup
from zonelake.workspace import materialize_with_metric, save

MIN_DOCUMENTS = 10
SHARD_LINES = 250_000
MAX_BROADCAST_BYTES = 64 << 20

_HASHES_SCHEMA = "route bigint, key bigint"
_SHARD_SCHEMA = "shard bigint, level_bits array<bigint>, words binary, fingerprints binary, counts binary"
_LINE_SCHEMA = "document string, line bigint"


def drop_frequent_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: "LineIndex | None" = None,
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from each row's ``text``.

    Adds or overwrites ``n_lines`` and ``n_dropped``; all rows and other columns are preserved.
    Texts of any length are split on line feeds. Comparison ignores surrounding whitespace and ASCII
    case, and blank lines are always kept. A null text counts as one empty line and is returned as
    an empty string. Every row counts as a document, including duplicates and rows with a null id.
    Empty input produces empty output.

    Document frequencies come from ``index``, which is built from ``documents`` by default.
    """
    index = index or LineIndex(documents, min_documents=min(min_documents, 2))
    if not 1 <= index.min_documents <= min_documents:
        raise ValueError(
            f"the index cannot tell lines found in {min_documents} documents"
        )

    lines = F.split(null_to_empty("row.text"), "\n")
    retained_lines = F.zip_with(
        lines, "counts", lambda line, count: F.when(count < min_documents, line)
    )
    dropped_counts = F.filter("counts", lambda count: count >= min_documents)
    columns = unpack_row(
        documents.columns,
        text=F.concat_ws("\n", retained_lines),
        n_lines=F.size("counts").cast("long"),
        n_dropped=F.size(dropped_counts).cast("long"),
    )
    return index.probe(documents).select(columns)


class LineIndex:
    """Index of each line's document frequency in ``documents``, stored in the shared workspace.

    Lines in fewer than ``min_documents`` documents are omitted. They fail the fingerprint check and
    get a count of 0, with a false positive rate of 1 in 2**32. Each shard holds about
    ``shard_lines`` lines.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        min_documents: int = 2,
        shard_lines: int = SHARD_LINES,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        doc_frequencies = (
            map_texts(documents, _hash_distinct_lines, _HASHES_SCHEMA)
            .groupBy("route", "key")
            .count()
        )
        lines, n_lines = materialize_with_metric(
            save, doc_frequencies.where(F.col("count") >= min_documents), row_count()
        )
        self.min_documents = min_documents
        self._shard_lines = shard_lines
        self._n_shards = n_lines // shard_lines + 1

        shards = (
            self._sharded(lines)
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
        shard_bytes = sum(
            F.octet_length(name) for name in ("words", "fingerprints", "counts")
        )
        self.shards, self.n_bytes = materialize_with_metric(
            save, shards, F.zeroifnull(F.sum(shard_bytes))
        )
        self._is_small = self.n_bytes <= max_broadcast_bytes

    def probe(self, documents: DataFrame) -> DataFrame:
        """Return each input as a ``row`` struct with its lines' document ``counts``, in line order.

        An index within ``max_broadcast_bytes`` is broadcast, avoiding a shuffle. Otherwise, line
        hashes are shuffled to their shards, with the same result. Only matches are joined back, so
        texts without a match are not shuffled.
        """
        rows = documents.select(pack_row(), sanitized_text(), doc_id())
        return (
            self._probe_in_place(rows)
            if self._is_small
            else self._probe_at_shards(rows)
        )

    def _probe_in_place(self, df: DataFrame) -> DataFrame:
        broadcast_shards = df.sparkSession.sparkContext.broadcast(
            self.shards.toArrow().to_pylist()
        )
        n_shards = self._n_shards

        @F.arrow_udf("array<bigint>")
        def line_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _probe_texts(texts, broadcast_shards, n_shards)

        return df.select("row", line_counts("text").alias("counts"))

    def _probe_at_shards(self, df: DataFrame) -> DataFrame:
        # Rows with the same id and text produce identical probes, so they can share a join key.
        document_key = F.struct("doc_id", F.xxhash64("text")).cast("string")
        df = df.withColumn("document", document_key)
        probes = df.select("document", "text").mapInArrow(
            _enumerate_lines, f"{_LINE_SCHEMA}, {_HASHES_SCHEMA}"
        )
        probes = self._sharded(save(probes))

        # Very frequent lines cause skew, so replicate hot shards to bound the probes per replica.
        n_replicas = F.ceil(row_count() / self._shard_lines).alias("n_copies")
        replica_counts = Lookup(probes.groupBy("shard").agg(n_replicas), ["shard"])
        probes = replica_counts.join(probes, "inner", identity=["document", "line"])
        probes = probes.withColumn(
            "copy", F.pmod(F.xxhash64("document", "line"), "n_copies")
        )
        replicas = replica_counts.join(
            self.shards, "inner", identity=["shard"]
        ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)))
        matches = (
            probes.groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(_probe_shard, f"{_LINE_SCHEMA}, count bigint")
        )
        sorted_matches = F.sort_array(F.collect_set(F.struct("line", "count"))).alias(
            "found"
        )
        matches_by_document = Lookup(
            matches.groupBy("document").agg(sorted_matches), ["document"]
        )
        counts = _densify_counts(
            F.coalesce("found", F.array()), F.size(F.split("text", "\n"))
        )
        return matches_by_document.join_few(df, "left").select(
            "row", counts.alias("counts")
        )

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.pmod("route", F.lit(self._n_shards)))


def _densify_counts(sparse_counts: Column, n_lines: Column) -> Column:
    """Expand (``line``, ``count``) entries, sorted by line, into a dense zero-filled array."""

    def zeros_before(line: Column, i: Column) -> Column:
        start = F.zeroifnull(F.get(sparse_counts, i - 1).line + 1)
        return F.array_repeat(F.lit(0).cast("long"), (line - start).cast("int"))

    runs = F.transform(
        sparse_counts,
        lambda entry, i: F.array_append(zeros_before(entry.line, i), entry["count"]),
    )
    return F.concat(F.flatten(runs), zeros_before(n_lines, F.size(sparse_counts)))


class _Shard:
    """A deserialized index shard that supports count lookups."""

    def __init__(self, record: dict):
        self._function = PerfectHash(
            np.frombuffer(record["words"], "<u8"), record["level_bits"]
        )
        self._fingerprints = np.frombuffer(record["fingerprints"], "<i4")
        bytes_per_count = len(record["counts"]) // len(self._fingerprints)
        self._counts = np.frombuffer(record["counts"], f"<u{bytes_per_count}")

    def counts(self, routes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        slots = self._function.slots(keys.view(np.uint64))
        is_match = (slots >= 0) & (self._fingerprints[slots] == _fingerprints(routes))
        return np.where(is_match, self._counts[slots], 0).astype(np.int64)


def _build_shard(lines: pa.Table) -> pa.Table:
    routes, keys, doc_frequencies = (
        lines[name].to_numpy() for name in ("route", "key", "count")
    )
    perfect_hash = PerfectHash.of(keys.view(np.uint64))
    slots = perfect_hash.slots(keys.view(np.uint64))
    fingerprints = np.zeros(len(lines), "<i4")
    counts = np.zeros(
        len(lines), np.min_scalar_type(doc_frequencies.max()).newbyteorder("<")
    )
    fingerprints[slots], counts[slots] = _fingerprints(routes), doc_frequencies
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "level_bits": [perfect_hash.level_bits],
            "words": [perfect_hash.words.tobytes()],
            "fingerprints": [fingerprints.tobytes()],
            "counts": [counts.tobytes()],
        }
    )


def _fingerprints(routes: np.ndarray) -> np.ndarray:
    return routes >> 32


class _HashedLines:
    """Line hashes for a batch of texts, in input order."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten())).cast(
            pa.binary()
        )
        hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, normalized.to_pylist())), "<i8"
        )
        self.routes = hashes[::2].copy()
        self.keys = hashes[1::2].copy()
        self.is_blank = pc.binary_length(normalized).to_numpy() == 0
        self.bounds = lengths_to_offsets(lines.value_lengths().to_numpy())
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.bounds))


def _hash_distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the hashes of non-blank lines, deduplicated within each document."""
    for batch in batches:
        lines = _HashedLines(batch["text"])
        order = np.lexsort((lines.routes, lines.keys, lines.texts))
        is_first = mark_run_starts(
            lines.routes[order], lines.keys[order], lines.texts[order]
        )
        distinct_indices = order[is_first & ~lines.is_blank[order]]
        yield pa.record_batch(
            {
                "route": lines.routes[distinct_indices],
                "key": lines.keys[distinct_indices],
            }
        )


def _enumerate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = _HashedLines(batch["text"])
        yield pa.record_batch(
            {
                "document": batch["document"].take(lines.texts),
                "line": np.arange(len(lines.texts)) - lines.bounds[lines.texts],
                "route": lines.routes,
                "key": lines.keys,
            }
        ).filter(~lines.is_blank)


def _probe_texts(
    texts: Iterator[pa.Array], broadcast_shards: Broadcast, n_shards: int
) -> Iterator[pa.Array]:
    shards = {record["shard"]: _Shard(record) for record in broadcast_shards.value}
    for batch in slice_batches(
        pa.record_batch({"text": text_array}) for text_array in texts
    ):
        lines = _HashedLines(batch["text"])
        counts = np.zeros(len(lines.keys), np.int64)
        shard_ids = lines.routes % n_shards
        for shard_id, shard in shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            counts[indices] = shard.counts(lines.routes[indices], lines.keys[indices])
        yield pa.ListArray.from_arrays(lines.bounds.astype(np.int32), counts)


def _probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
    counts = np.zeros(len(probes), np.int64)
    for shard in map(_Shard, shard_table.to_pylist()):
        counts = shard.counts(probes["route"].to_numpy(), probes["key"].to_numpy())
    results = probes.select(["document", "line"]).append_column(
        "count", pa.array(counts)
    )
    return results.filter(counts > 0)
