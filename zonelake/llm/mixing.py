"""Mix sources to target weights using hierarchical token budget allocation.

The token budget is allocated top-down over a tree of domains, languages and sources. A node's
shortfall is redistributed to its siblings, and only a shortfall that no sibling can cover goes to
the parent's siblings. Each source then contributes full epochs plus one partial epoch, taken as a
prefix of that epoch's seeded order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.llm.corpus import (
    doc_id,
    estimated_tokens,
    null_to_empty,
    unpack_row,
    pack_row,
)
from zonelake.operators.lookup import Lookup
from zonelake.workspace import checkpoint, materialize_with_metric, save

LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a corpus.

    Weights are relative among siblings; unlisted names default to 1, and a weight of 0 excludes a
    branch. The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the corpus's
    tokens. No source is sampled more than ``max_epochs`` times, even if the budget is not met.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "general"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in self._weights().values() for weight in level.values()
        ]
        if (
            min(*weights, self.budget_tokens or 0, self.budget_share, self.max_epochs)
            < 0
        ):
            raise ValueError("weights, budgets and epochs cannot be negative")

    def weight(self, level: str) -> Column:
        """Return the configured weight for each value of the ``level`` column."""
        weights = {
            name: float(weight) for name, weight in self._weights()[level].items()
        }
        return _lookup_or_default(F.col(level), weights, 1.0)

    def _weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(LEVELS, (self.domain_weights, self.lang_weights, self.source_weights))
        )


def mix_sources(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return the sampled rows, once per epoch, with ``domain``, ``n_tokens`` and 0-based ``epoch``.

    ``tokens`` is each document's token count, estimated from its length by default. Documents are
    never truncated: each source contributes the number of documents that comes closest to its
    quota. The result depends only on the rows and the seed. Texts are not shuffled as long as one
    row per source can be broadcast.

    A null language or source is treated as the empty string. Documents with no tokens, such as
    those with null or empty text, are never sampled. Duplicate rows each count and are sampled
    together, and a null id is treated like any other id. Input columns named like the three added
    columns are overwritten; all others are preserved. Empty input returns no rows.
    """
    rows = documents.select(pack_row(), *_mixing_columns(mixture, tokens)).where(
        "tokens > 0"
    )
    metadata = save(rows.drop("row"))
    plan = Lookup(
        _with_cutoffs(_compute_quotas(metadata, mixture), metadata, mixture.seed),
        LEVELS,
    )

    in_partial_epoch = F.when(
        _sampling_key(mixture.seed) <= F.col("last_draw"), 1
    ).otherwise(0)
    sampled = plan.join(rows, "inner", identity=["identity"]).withColumn(
        "copies", F.col("whole_epochs") + in_partial_epoch
    )
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
    columns = unpack_row(
        documents.columns,
        domain=F.col("domain"),
        n_tokens=F.col("tokens"),
        epoch=F.col("epoch"),
    )
    return sampled.where("copies > 0").select("*", epochs).select(columns)


def build_mixing_plan(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return the ``available`` tokens and the token ``quota`` per domain, language and source."""
    metadata = documents.select(*_mixing_columns(mixture, tokens)).where("tokens > 0")
    return _compute_quotas(metadata, mixture).select(*LEVELS, "available", "quota")


def _mixing_columns(mixture: Mixture, tokens: Column | None) -> list[Column]:
    text = null_to_empty("text")
    source = null_to_empty("source")
    return [
        _lookup_or_default(
            source, mixture.domain_of_source, mixture.default_domain
        ).alias("domain"),
        null_to_empty("lang").alias("lang"),
        source.alias("source"),
        (estimated_tokens(text) if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
        F.xxhash64(doc_id(), text).alias("identity"),
    ]


def _lookup_or_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def _compute_quotas(metadata: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per leaf with its token quota, excluding zero-weight branches."""
    leaves = metadata.groupBy(*LEVELS).agg(
        row_count().alias("n_documents"), F.sum("tokens").alias("available")
    )
    leaves, corpus_tokens = materialize_with_metric(
        checkpoint, leaves, F.sum("available")
    )
    budget = mixture.budget_tokens
    if budget is None:
        budget = round(mixture.budget_share * (corpus_tokens or 0))

    leaves = leaves.where(F.least(*map(mixture.weight, LEVELS)) > 0)
    capacity = F.sum(F.floor(F.col("available") * mixture.max_epochs)).alias("capacity")
    totals = [F.sum(name).alias(name) for name in ("n_documents", "available")]
    quotas = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = leaves.groupBy(*parent_keys, level).agg(capacity, *totals)
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(budget))
        else:
            nodes = nodes.join(
                quotas.select(*parent_keys, F.col("quota").alias("budget")), parent_keys
            )
        quotas = _allocate_budget(nodes, parent_keys, level, mixture.weight(level))
    return quotas


def _allocate_budget(
    nodes: DataFrame, parent_keys: list[str], level: str, weight: Column
) -> DataFrame:
    """Split each parent's budget among its children by weight, capping each at its capacity.

    Siblings are exhausted in order of capacity per unit weight. Assuming all preceding siblings are
    exhausted, each node gives a candidate rate: the remaining budget divided by the remaining
    weight. The actual rate is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    sort_keys = [F.col("capacity") / weight, F.col(level)]
    preceding_window = sibling_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(*(key.desc() for key in sort_keys))
    remaining_budget = F.col("budget") - F.zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    with_rates = nodes.withColumn(
        "rate", remaining_budget / F.sum(weight).over(remaining_window)
    )
    quota = F.least("capacity", F.round(weight * F.max("rate").over(sibling_window)))
    return with_rates.withColumn("quota", quota.cast("long")).drop(
        "rate", "budget", "capacity"
    )


def _with_cutoffs(quotas: DataFrame, metadata: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's full epoch count and the inclusive sampling cutoff of its partial epoch.

    To avoid sorting a leaf of n documents, tokens are summed over about sqrt(n) sampling key
    ranges. Only the range in which the quota is reached, about sqrt(n) documents, is sorted.
    """
    leaves = quotas.selectExpr(
        *LEVELS,
        "quota DIV available AS whole_epochs",
        "quota % available AS wanted",
        "ceil(sqrt(n_documents)) AS n_ranges",
    )
    leaves = Lookup(leaves, LEVELS)
    candidates = leaves.join(metadata, "inner", identity=["identity"]).withColumn(
        "draw", _sampling_key(seed)
    )
    candidates = candidates.withColumn(
        "range", F.floor(F.col("draw") / 2.0**64 * F.col("n_ranges"))
    )

    cutoff_ranges = Lookup(
        _find_cutoff_step(candidates, "range").drop("tokens"), [*LEVELS, "range"]
    )
    in_cutoff_range = cutoff_ranges.join(
        candidates.drop("wanted"), "inner", identity=["identity"]
    )
    include_last = 2 * F.col("wanted") >= F.col("tokens")
    cutoff_key = F.when(include_last, F.col("draw")).otherwise(
        F.try_subtract("draw", F.lit(1))
    )
    cutoffs = _find_cutoff_step(in_cutoff_range, "draw").select(
        *LEVELS, cutoff_key.alias("last_draw")
    )
    return leaves.table.join(cutoffs, LEVELS, "left").select(
        *LEVELS, "whole_epochs", "last_draw"
    )


def _find_cutoff_step(candidates: DataFrame, step_col: str) -> DataFrame:
    """Find the ``step_col`` value at which each leaf's cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that step.
    """
    steps = candidates.groupBy(*LEVELS, "wanted", step_col).agg(
        F.sum("tokens").alias("tokens")
    )
    tokens_before = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(step_col)
    ) - F.col("tokens")
    return steps.withColumn("wanted", F.col("wanted") - tokens_before).where(
        "wanted BETWEEN 1 AND tokens"
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within a leaf's partial epoch."""
    return F.xxhash64(F.lit(seed), "whole_epochs", "identity")
