"""Mixing sources to target weights by hierarchical budgeting, in built-in functions only.

A budget of tokens flows down the tree domain > language > source, and each node divides its share
among its children by weight. What a child cannot supply goes to its siblings. Only if they all run
short does the rest go to the siblings of their parent, and so on upwards.

A leaf's stream is its documents in a new seeded order for each epoch. It contributes the shortest
prefix of that stream that fills its budget. The prefix is found on ids and sizes alone, and is then
applied to the documents as one cutoff per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cataloom.llm.frames import with_group_offsets, get_shuffle_partitions
from cataloom.operators.relational import lookup_join
from cataloom.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """What a mixture should look like.

    Attributes:
        domains: the sources of each domain. All others, and null, belong to `default_domain`.
        weights: per level, the weight of a name among its siblings. Names that are not listed,
            and null, weigh 1. A weight of 0 leaves the whole branch out.
        tokens: the size of the mixture. Without it, that is `share` times the size of the corpus.
        max_epochs: how often a document may be used.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    default_domain: str = "other"
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        sources = list(chain(*self.domains.values()))
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"weights can be given for {LEVELS}")
        if min(*weights, self.tokens or 0, self.share, self.max_epochs - 1) < 0:
            raise ValueError(
                "weights and sizes must not be negative, and max_epochs not below 1"
            )
        if len(set(sources)) < len(sources):
            raise ValueError("a source can belong to only one domain")


def word_count(text_column: str = "text") -> Column:
    """The number of runs between ASCII white space in the whole text; 0 for null."""
    return coalesce(regexp_count(text_column, lit(r"\S+")), lit(0)).cast("bigint")


def mix_sources(
    docs: DataFrame,
    recipe: MixtureConfig,
    tokens: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """The rows of the mixture, each once per epoch that uses it, with `domain` and `epoch` added.

    `docs` needs `lang` and `source`, in which null is a name like any other. A leaf exceeds its
    budget by less than its last document, however long that is. If the whole tree runs short, all
    that it can supply is returned.

    Null and empty texts cost nothing, and are taken if they fall within the prefix. Rows that share
    an id, null or not, have one place in their leaf's order, and are taken or left together.

    Args:
        tokens: the size of a document; by default its `word_count`. Null or negative counts as 0.
    """
    size = greatest((word_count() if tokens is None else tokens).cast("bigint"), lit(0))
    rows = docs.select(
        _domain_of_source(recipe).alias("domain"),
        col("lang").cast("string"),
        col("source").cast("string"),
        col(id_column).cast("string").alias("id"),
        size.alias("weight"),
        struct("*").alias("row"),
    )
    sizes = materialize(
        rows.groupBy(*LEVELS, "id").agg(F.sum("weight").alias("weight"))
    )
    leaves = materialize(sizes.groupBy(*LEVELS).agg(F.sum("weight").alias("tokens")))
    epochs = ("budget DIV tokens AS full_epochs", "budget % tokens AS remainder")
    quotas = materialize(
        allocate_leaf_budgets(leaves, recipe).selectExpr(*LEVELS, *epochs)
    )

    place_in_last_epoch = xxhash64(lit(recipe.seed), "full_epochs", "id")
    last_epoch = lookup_join(sizes, quotas.filter("remainder > 0"), LEVELS)
    placed = last_epoch.withColumn("place", place_in_last_epoch)
    cutoffs = (
        with_group_offsets(placed, LEVELS, get_shuffle_partitions(docs))
        .filter(col("offset") < col("remainder"))
        .groupBy(*LEVELS)
        .agg(F.max("place").alias("cutoff"))
    )
    prefixes = materialize(lookup_join(quotas, cutoffs, LEVELS, "left"))

    in_last_epoch = when(place_in_last_epoch <= col("cutoff"), 1).otherwise(0)
    row = col("row").withField("domain", col("domain")).withField("epoch", col("epoch"))
    return (
        lookup_join(rows, prefixes, LEVELS)
        .withColumn("n_epochs", (col("full_epochs") + in_last_epoch).cast("int"))
        .filter("n_epochs > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("n_epochs") - 1)))
        .select(row.alias("row"))
        .select("row.*")
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add the whole-number `budget` to leaves of `domain, lang, source, tokens`.

    Leaves without tokens, or under a weight of 0, get no row.
    """
    if recipe.tokens is None:
        total = leaves.agg(floor(F.sum("tokens") * recipe.share)).scalar()
    else:
        total = lit(recipe.tokens)
    wanted = least(*(_weight(recipe, level) for level in LEVELS)) > 0
    supplying = leaves.filter(wanted & (col("tokens") > 0))

    def nodes_at(depth: int) -> DataFrame:
        return supplying.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum("tokens").alias("tokens")
        )

    nodes = _split_budget(nodes_at(0).withColumn("budget", total), 0, recipe)
    for depth in range(1, len(LEVELS)):
        children = lookup_join(nodes_at(depth), nodes.drop("tokens"), LEVELS[:depth])
        nodes = _split_budget(children, depth, recipe)
    return nodes


def _split_budget(children: DataFrame, depth: int, recipe: MixtureConfig) -> DataFrame:
    """Replace the parent's `budget` by each child's part of it, by water-filling.

    Every child gets the same tokens per unit of weight, or all that it has. Children are ordered by
    how soon they run dry; the rate is the highest that results from taking those before one as dry.
    """
    weight = _weight(recipe, LEVELS[depth])
    capacity = col("tokens") * recipe.max_epochs
    siblings = Window.partitionBy(*LEVELS[:depth]).orderBy("dry_at", LEVELS[depth])
    so_far = siblings.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = siblings.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    tokens_left = col("budget") - (F.sum(capacity).over(so_far) - capacity)
    weight_left = F.sum(weight).over(everyone) - F.sum(weight).over(so_far) + weight
    exact = least(capacity, weight * F.max("rate").over(everyone))
    # Rounding the running total rather than each part makes the parts add up to the whole.
    return (
        children.withColumn("dry_at", capacity / weight)
        .withColumn("rate", tokens_left / weight_left)
        .withColumn("exact", exact)
        .withColumn("reached", F.round(F.sum("exact").over(so_far)).cast("bigint"))
        .withColumn("budget", col("reached") - lag("reached", 1, 0).over(siblings))
        .select(*LEVELS[: depth + 1], "tokens", "budget")
    )


def _domain_of_source(recipe: MixtureConfig) -> Column:
    domains = {
        source: name for name, sources in recipe.domains.items() for source in sources
    }
    return _map_values("source", domains, recipe.default_domain)


def _weight(recipe: MixtureConfig, level: str) -> Column:
    return _map_values(level, recipe.weights.get(level, {}), 1.0)


def _map_values(
    column: str, values: Mapping[str, str | float], default: str | float
) -> Column:
    if not values:
        return lit(default)
    table = create_map(*map(lit, chain(*values.items())))
    return coalesce(try_element_at(table, col(column).cast("string")), lit(default))
