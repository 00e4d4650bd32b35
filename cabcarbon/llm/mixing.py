"""Sample a corpus to target mixture weights over a hierarchy, such as domain, language and source.

The token budget is allocated top-down in proportion to the weights. Budget beyond a node's
capacity is redistributed to its siblings, and to other branches only once all siblings are
exhausted. Each leaf then fills its budget from consecutive epochs, each a seeded shuffle of its
documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.steps import (
    Store,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
    working_tables,
)
from cabcarbon.llm.text import WORD_PATTERN
from cabcarbon.operators.joins import join_lookup

# The cutoff in a leaf's last epoch is found by radix selection on the leading 8, 16, 24 and then
# all 64 bits of the sampling keys, so no task has to sort an entire leaf.
_PREFIX_SHIFTS = (56, 48, 40, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy. Weights are normalized across siblings that have documents.

    A null ``label`` is treated as the empty string. ``other`` is the default weight for labels
    missing from ``weights``.
    """

    label: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.other, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def label_text(self) -> Column:
        label = F.col(self.label) if isinstance(self.label, str) else self.label
        return F.coalesce(label.cast("string"), F.lit(""))

    def weight_of(self, label_column: str) -> Column:
        return lookup_value(
            label_column,
            {name: float(w) for name, w in self.weights.items()},
            float(self.other),
        )


def lookup_value(column: str, mapping: Mapping, default) -> Column:
    """Look up a column's value in a small mapping, falling back to ``default``."""
    if not mapping:
        return F.lit(default)
    literal_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(literal_map, F.col(column)), F.lit(default))


def mix_documents(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    token_budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled rows with ``n_tokens``, once per zero-based ``epoch`` they appear in.

    ``token_budget`` is measured in words and defaults to ``share`` of the corpus's word count.
    Each leaf is capped at ``max_epochs`` times its own word count. Documents are never truncated:
    a leaf ends at the document boundary nearest to its budget. Texts without words are dropped.
    Rows with the same ``doc_id`` (including null) and text are kept or dropped together.
    """
    keys = [f"level_{depth}" for depth in range(len(levels))]
    rows = pack_rows(
        docs.filter(text_or_empty().rlike(WORD_PATTERN)),
        **{key: level.label_text() for key, level in zip(keys, levels)},
        identity=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
        n_tokens=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
    )
    with working_tables(docs.sparkSession) as store:
        doc_sizes = store(rows.drop("row"))
        leaves = store(doc_sizes.groupBy(*keys).agg(F.sum("n_tokens").alias("supply")))
        if token_budget is None:
            token_budget = round(share * (leaves.agg(F.sum("supply")).first()[0] or 0))
        budgets = allocate_leaf_budgets(
            leaves, dict(zip(keys, levels)), token_budget, max_epochs
        )
        cutoffs = stored(_find_cutoff_documents(doc_sizes, budgets, keys, store))

    sampling_key = _sampling_key()
    cutoff = F.col("prefix")
    in_last_epoch = (sampling_key < cutoff) | (
        (sampling_key == cutoff) & (2 * F.col("rest") >= F.col("size"))
    )
    n_epochs = F.col("full_epochs").cast("int") + in_last_epoch.cast("int")
    sampled = join_lookup(rows, cutoffs, keys).select(
        "row", "n_tokens", F.posexplode(F.array_repeat(F.lit(True), n_epochs))
    )
    return unpack_rows(sampled, epoch=F.col("pos"), n_tokens=F.col("n_tokens"))


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Mapping[str, MixtureLevel],
    token_budget: int,
    max_epochs: float,
) -> DataFrame:
    """Add a ``budget`` to ``leaves``, which must have ``supply`` and one label column per level.

    Budgets are integers that sum to ``token_budget``, or to the total capacity if that is smaller.
    Leaves in a zero-weight branch are dropped.
    """
    for key, level in levels.items():
        leaves = leaves.filter(level.weight_of(key) > 0)
    parent_keys, parents = [], None
    for key, level in levels.items():
        nodes = leaves.groupBy(*parent_keys, key).agg(
            F.sum("supply").alias("supply"),
            F.sum(F.floor(F.col("supply") * max_epochs)).alias("capacity"),
        )
        if parents is None:
            nodes = nodes.withColumn("available", F.lit(token_budget))
        else:
            nodes = nodes.join(
                parents.select(*parent_keys, F.col("budget").alias("available")),
                parent_keys,
            )
        parents = _allocate_among_siblings(
            nodes.withColumn("weight", level.weight_of(key)), parent_keys, key
        )
        parent_keys = [*parent_keys, key]
    return parents


def _allocate_among_siblings(
    nodes: DataFrame, parent_keys: list[str], key: str
) -> DataFrame:
    """Allocate the ``available`` budget among siblings by weight, capping each at ``capacity``."""
    siblings = Window.partitionBy(*parent_keys, "available")
    exhaustion_order = siblings.orderBy(F.col("capacity") / F.col("weight"), key)
    reverse_order = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(key)
    )
    preceding_capacity = F.sum("capacity").over(exhaustion_order) - F.col("capacity")
    # Tokens per unit weight if exactly the preceding siblings are exhausted. The maximum applies.
    rate = (F.col("available") - preceding_capacity) / F.sum("weight").over(
        reverse_order
    )
    exact_quota = F.least("capacity", F.col("weight") * F.max("rate").over(siblings))
    quotas = nodes.withColumn("rate", rate).withColumn("exact", exact_quota)

    floor_quota = F.floor("exact")
    has_capacity = floor_quota < F.col("capacity")
    unallocated = F.col("available") - F.sum(floor_quota).over(siblings)
    remainder_rank = F.row_number().over(
        siblings.orderBy(has_capacity.desc(), floor_quota - F.col("exact"), key)
    )
    budget = floor_quota + (has_capacity & (remainder_rank <= unallocated)).cast("long")
    return quotas.select(*parent_keys, key, "supply", budget.alias("budget"))


def _sampling_key() -> Column:
    """Return the hash that orders documents within their leaf's last epoch."""
    return F.xxhash64("identity", "full_epochs")


def _find_cutoff_documents(
    doc_sizes: DataFrame, budgets: DataFrame, keys: list[str], store: Store
) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the document at which its budget is exhausted.

    That document has sampling key ``prefix`` and ``size`` tokens, of which ``rest`` fit the budget.
    """
    cutoffs = budgets.selectExpr(
        *keys, "budget DIV supply AS full_epochs", "budget % supply AS rest"
    )
    matches_prefix = F.lit(True)
    for shift in _PREFIX_SHIFTS:
        candidates = join_lookup(doc_sizes, store(cutoffs), keys).filter(matches_prefix)
        bins = candidates.groupBy(
            *keys,
            "full_epochs",
            "rest",
            F.shiftright(_sampling_key(), shift).alias("prefix"),
        ).agg(F.sum("n_tokens").alias("size"))
        offset = F.sum("size").over(
            Window.partitionBy(*keys).orderBy("prefix")
        ) - F.col("size")
        cutoffs = bins.withColumn("rest", F.col("rest") - offset).filter(
            "0 <= rest AND rest < size"
        )
        matches_prefix = F.shiftright(_sampling_key(), shift) == F.col("prefix")
    return cutoffs
