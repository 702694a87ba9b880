"""Sample a corpus to match target token shares across several margins at once.

Documents are aggregated into cells, one per combination of margin values (e.g. source, language
and topic). Iterative proportional fitting (raking) then scales the cell weights to each margin's
targets in turn until they converge. A cell's weight, capped at 1, is the sampling probability of
its documents, so nothing is upsampled. A value with fewer tokens than its target is kept in full.

Only the DataFrame API is used. The corpus is scanned twice and only cells are shuffled, unless
there are too many to broadcast.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    lower,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tidevault.llm.columns import bind_once, empty_if_null, uniform
from tidevault.operators.frames import materialize_with_count, union_all
from tidevault.operators.joins import broadcast_if_small, lookup_join

# Fit up to this many cells in one task, several sweeps per job. Larger tables need a job per sweep.
MAX_TASK_CELLS = 100_000
_SWEEPS_PER_TASK = 4
# Cap the weights, which would otherwise diverge for cells that can't meet their target.
_MAX_WEIGHT = 1e9

GENERAL_TOPIC = "general"
# A rough substitute for a topic classifier: the first topic with a matching keyword is assigned.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("function", "http", "password", "token"),
    "contact": ("@", "phone"),
}


@dataclass(frozen=True)
class Margin:
    """A stratification dimension and the target token share of each of its values.

    Attributes:
        value: the column or expression to stratify by. Null is treated as a regular value.
        shares: explicit target shares by value. Shares of values with no tokens are redistributed.
        exponent: other values split the remaining share in proportion to their token count raised
            to this power. 1 preserves their proportions, and 0 weights them equally.
    """

    value: Column | str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or math.fsum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative, nor add up to more than 1")


@dataclass(frozen=True)
class Mixture:
    """Fitted per-cell sampling probabilities, with methods to apply them.

    A document's random draw depends only on its ``doc_id`` and the seed, so within a cell, rows
    with the same id (including null) are kept or dropped together. Documents in cells not seen
    during fitting are dropped.

    Attributes:
        cells: one row per ``cell``, with its margin ``values`` and ``targets``, ``tokens`` and
            ``probability``.
    """

    margins: Mapping[str, Margin]
    tokens: Column
    cells: DataFrame
    cell_count: int

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled documents with all their columns."""
        packed = docs.select(
            "doc_id", _margin_values(self.margins), struct("*").alias("doc")
        )
        return self._drawn(packed, seed).filter("sampled").select("doc.*")

    def decisions(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row's ``doc_id``, margins, ``n_tokens``, ``probability`` and ``sampled``."""
        df = docs.select(
            "doc_id", _margin_values(self.margins), self.tokens.alias("n_tokens")
        )
        margin_cols = [
            col("values")[i].alias(name) for i, name in enumerate(self.margins)
        ]
        flagged = self._drawn(df, seed)
        return flagged.select(
            "doc_id", *margin_cols, "n_tokens", "probability", "sampled"
        )

    def report(self) -> DataFrame:
        """Return the available, target and expected token counts per ``margin`` and ``value``."""
        return union_all(
            self.cells.groupBy(
                lit(name).alias("margin"), col("values")[i].alias("value")
            ).agg(
                F.sum("tokens").alias("tokens"),
                F.max(col("targets")[i]).alias("target_tokens"),
                F.sum(col("tokens") * col("probability")).alias("expected_tokens"),
            )
            for i, name in enumerate(self.margins)
        )

    def _drawn(self, df: DataFrame, seed: int) -> DataFrame:
        probabilities = broadcast_if_small(
            self.cells.select("cell", "probability"), self.cell_count
        )
        return (
            df.withColumn("cell", _cell_key())
            .join(probabilities, "cell", "left")
            .fillna({"probability": 0.0})
            .withColumn("sampled", uniform(seed, "doc_id") < col("probability"))
        )


def fit_mixture(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    tokens: Column,
    fraction: float,
    *,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
    max_task_cells: int = MAX_TASK_CELLS,
) -> Mixture:
    """Fit weights that sample about ``fraction`` of all tokens while matching the margin targets.

    ``tokens`` is a document's token count. Null and negative counts are treated as 0, and
    duplicate rows are each counted. Fitting stops when a sweep changes no probability by more than
    ``tolerance``, or after ``max_sweeps``. If targets conflict, the last margin takes precedence;
    use ``Mixture.report`` to inspect the result.
    """
    tokens = greatest(tokens.cast("long"), lit(0))
    cells, cell_count = materialize_with_count(
        docs.select(_margin_values(margins), tokens.alias("tokens"))
        .groupBy("values")
        .agg(F.sum("tokens").alias("tokens"))
    )
    table = _CellTable(len(margins), in_one_task=cell_count <= max_task_cells)
    cells = table.with_targets(cells, list(margins.values()), fraction)
    cells = cells.withColumn("weight", lit(float(fraction)))

    sweeps_per_job = _SWEEPS_PER_TASK if table.in_one_task else 1
    for _ in range(0, max_sweeps, sweeps_per_job):
        for _ in range(sweeps_per_job):
            cells = table.sweep(cells.withColumn("before", _sampling_probability()))
        exceeds_tolerance = F.abs(_sampling_probability() - col("before")) > tolerance
        cells, unconverged_count = materialize_with_count(
            cells, where=exceeds_tolerance
        )
        if not unconverged_count:
            break
    fitted = cells.withColumns(
        {"cell": _cell_key(), "probability": _sampling_probability()}
    )
    return Mixture(margins, tokens, fitted.drop("weight", "before"), cell_count)


def classify_topic(
    text: Column | str, keywords: Mapping[str, tuple[str, ...]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the lowercased text, or ``GENERAL_TOPIC``."""

    def first_match(lower_text: Column) -> Column:
        matches = [
            when(reduce(or_, map(lower_text.contains, words)), topic)
            for topic, words in keywords.items()
        ]
        return coalesce(*matches, lit(GENERAL_TOPIC))

    return bind_once(lower(empty_if_null(text)), first_match)


@dataclass(frozen=True)
class _CellTable:
    """Fitting steps. Small cell tables need no shuffle; large ones are aggregated at each step."""

    margin_count: int
    in_one_task: bool

    def with_targets(
        self, cells: DataFrame, margins: list[Margin], fraction: float
    ) -> DataFrame:
        """Add ``targets``, the target token count for the cell's value in each margin."""
        tokens = col("tokens")
        explicit_shares = []
        size_weights = []
        sums = [F.sum(tokens)]
        for i, margin in enumerate(margins):
            cells = self._with_sum(cells, i, tokens, f"supply_{i}")
            marginal_tokens = col(f"supply_{i}")
            explicit_shares.append(_target_share(margin, col("values")[i]))
            size_weights.append(
                when(
                    explicit_shares[i].isNull(), F.pow(marginal_tokens, margin.exponent)
                )
            )
            # Weight each cell by its fraction of the value's tokens so every value is counted once.
            cell_fraction = try_divide(tokens, marginal_tokens)
            sums += [
                F.sum(cell_fraction * explicit_shares[i]),
                F.sum(cell_fraction * size_weights[i]),
            ]
        total_tokens, *sums = cells.agg(*map(zeroifnull, sums)).first()

        targets = []
        for i, (explicit_sum, weight_sum) in enumerate(
            zip(sums[::2], sums[1::2], strict=True)
        ):
            if weight_sum:
                share = coalesce(
                    explicit_shares[i],
                    size_weights[i] * (max(0, 1 - explicit_sum) / weight_sum),
                )
            else:
                share = zeroifnull(try_divide(explicit_shares[i], lit(explicit_sum)))
            targets.append(share * (fraction * total_tokens))
        return cells.select("values", "tokens", array(*targets).alias("targets"))

    def sweep(self, cells: DataFrame) -> DataFrame:
        """Scale the weights to each margin's targets in turn."""
        for i in range(self.margin_count):
            cells = self._with_sum(
                cells, i, col("tokens") * _sampling_probability(), "expected"
            )
            factor = coalesce(try_divide(col("targets")[i], "expected"), lit(1.0))
            weight = least(col("weight") * factor, lit(_MAX_WEIGHT))
            cells = cells.withColumn("weight", weight).drop("expected")
        return cells

    def _with_sum(
        self, cells: DataFrame, margin_idx: int, amount: Column, name: str
    ) -> DataFrame:
        """Add the sum of ``amount`` over all cells with the same value in the given margin."""
        value = F.slice("values", margin_idx + 1, 1)
        if self.in_one_task:
            return cells.coalesce(1).withColumn(
                name, F.sum(amount).over(Window.partitionBy(value))
            )
        keyed = cells.withColumn("value", value)
        sums = keyed.groupBy("value").agg(F.sum(amount).alias(name))
        return lookup_join(keyed, sums, "value").drop("value")


def _margin_values(margins: Mapping[str, Margin]) -> Column:
    values = (margin.value for margin in margins.values())
    columns = (col(value) if isinstance(value, str) else value for value in values)
    return array(*[column.cast("string") for column in columns]).alias("values")


def _cell_key() -> Column:
    """Return a fixed-width join key, so the cell count bounds the broadcast size."""
    return xxhash64(to_json("values"))


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _target_share(margin: Margin, value: Column) -> Column:
    entries = [
        lit(item)
        for key, share in margin.shares.items()
        for item in (key, float(share))
    ]
    return try_element_at(create_map(*entries).cast("map<string,double>"), value)
