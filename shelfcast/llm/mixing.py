"""Mix data sources according to target weights that vary over the course of training.

Each source's weight schedule is integrated to get its cumulative demand in words. Its documents are ordered
by a seeded hash and repeated each epoch, and inverting the demand gives the scheduled time of each copy. The
training position is the cumulative demand across all sources at that time.

Planning shuffles document sizes rather than text. Running totals are computed in range-partitioned blocks,
so a large source spans partitions, and the sources are never collected to the driver.

Edge cases: a null source is treated as a regular source. Null or blank text has size 0 and is never sampled.
Duplicate rows are planned individually, and null ids are kept. Empty input returns an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.words import identity, deduplicate_by_identity, split_on_whitespace
from shelfcast.operators.ordering import with_row_number, with_running_total
from shelfcast.workspace import stash

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and sampling limits.

    A schedule lists a source's weight at evenly spaced points from the start to the end of training, with
    linear interpolation. Sources are sorted by code point (nulls last) and assigned schedules from ``cycle``
    round-robin, unless overridden in ``named``. A total of ``budget`` times the corpus word count is allocated
    in proportion to mean weight. Each source is capped at ``max_epochs`` times its own word count, and any
    excess is redistributed to the other sources.
    """

    cycle: Sequence[Schedule] = ((1.0, 1.0),)
    named: Mapping[str | None, Schedule] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        lengths = {len(schedule) for schedule in (*self.cycle, *self.named.values())}
        if not self.cycle or len(lengths) != 1 or min(lengths) < 2:
            raise ValueError(
                f"need a cycle, and schedules of one length, at least two: {self}"
            )
        if self.schedules.min() < 0 or self.budget <= 0 or self.max_epochs <= 0:
            raise ValueError(
                f"need no negative weights, and a positive budget and epoch limit: {self}"
            )

    @property
    def schedules(self) -> np.ndarray:
        return np.array([*self.cycle, *self.named.values()], float)


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each row's ``doc_id, source, size, source_size, target, taken`` and the ``positions`` of its copies.

    Sizes are word counts, split on ASCII whitespace. Documents are sampled whole, so a source's sampled word
    count is within half a document of its target. The plan is deterministic given the rows and the curriculum.
    """
    return _build_plan(docs, curriculum).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "positions"
    )


def mix_documents(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the rows of ``docs``, once per planned copy, range-partitioned and sorted by training position.

    Rows with the same id, source and text are treated as interchangeable.
    """
    copies = _build_plan(docs, curriculum).select(
        identity("digest"), explode("positions").alias("position")
    )
    return (
        deduplicate_by_identity(docs, _content_hash())
        .join(copies, "identity")
        .orderBy("position", "identity")
        .select("row.*")
    )


def _content_hash() -> Column:
    return xxhash64(isnull("source"), "source", isnull("text"), "text")


def _build_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    word_count = size(split_on_whitespace("text")).cast("long")
    doc_sizes = stash(
        docs.select(
            "doc_id",
            "source",
            _content_hash().alias("digest"),
            word_count.alias("size"),
        )
    )
    sources = _with_targets(
        _summarise_sources(doc_sizes, curriculum), curriculum
    ).withColumnRenamed("source", "name")

    # Break ties on the input partition id so that a large group of duplicate rows can span multiple blocks.
    joined = doc_sizes.withColumn("origin", spark_partition_id()).join(
        sources, col("source").eqNullSafe(col("name"))
    )
    sort_keys = [
        xxhash64(lit(curriculum.seed), "doc_id", "digest"),
        "doc_id",
        "digest",
        "origin",
    ]
    running_totals = with_running_total(
        joined, "rank", sort_keys, col("size"), "words_so_far"
    )

    # Schedule each copy when demand reaches its midpoint, and keep it only if that is before training ends.
    epochs = sequence(lit(0), lit(ceil(curriculum.max_epochs) - 1))
    midpoint = col("words_so_far") - col("size") / 2
    midpoints = transform(epochs, lambda epoch: epoch * col("source_size") + midpoint)
    selected = F.filter(
        midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = _CumulativeDemand(sources, curriculum).positions(
        transform(selected, lambda offset: offset / col("target"))
    )
    return running_totals.withColumns(
        {"positions": positions, "taken": size(selected) * col("size")}
    )


def _summarise_sources(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each source's ``source_size``, ``rank``, ``schedule`` index and mean ``weight``."""
    source_sizes = stash(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked = with_row_number(source_sizes, [asc_nulls_last("source")], "rank")
    schedule_index = ((col("rank") - 1) % len(curriculum.cycle)).cast("int")
    for index, name in enumerate(curriculum.named, len(curriculum.cycle)):
        schedule_index = when(col("source").eqNullSafe(name), index).otherwise(
            schedule_index
        )
    weights = lit(_integrate_schedules(curriculum.schedules)[:, -1].tolist())
    return stash(
        ranked.withColumn("schedule", schedule_index).withColumn(
            "weight", weights[col("schedule")]
        )
    )


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit weight until uncapped sources fill the budget."""
    cap = col("source_size") * float(curriculum.max_epochs)
    level = 0.0
    while True:
        is_capped = level * col("weight") >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            _exact_sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            break
        next_level = (
            curriculum.budget * total_words - curriculum.max_epochs * capped_words
        ) / uncapped_weight
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", least(cap, level * col("weight")))


class _CumulativeDemand:
    """Cumulative demand over training time, as a fraction per schedule and as a word count across all sources."""

    def __init__(self, sources: DataFrame, curriculum: Curriculum):
        mean_weights = _integrate_schedules(curriculum.schedules)[:, -1:]
        rates = curriculum.schedules / np.where(mean_weights > 0, mean_weights, 1)
        targets = dict(
            sources.groupBy("schedule").agg(_exact_sum(col("target"))).collect()
        )
        total_rates = (
            np.array([targets.get(index, 0.0) for index in range(len(rates))]) @ rates
        )
        self._rates, self._shares = (
            lit(table.tolist())[col("schedule")]
            for table in (rates, _integrate_schedules(rates))
        )
        self._all_rates = lit(total_rates.tolist())
        self._all_words = lit(_integrate_schedules(total_rates).tolist())
        self._phases = len(total_rates) - 1

    def positions(self, shares: Column) -> Column:
        """Return the total demand in words when the row's source reaches each fraction of its target in ``shares``."""
        return transform(
            transform(transform(shares, self._phase), self._time), self._words
        )

    def _phase(self, share: Column) -> Column:
        started_phases = F.filter(
            F.slice(self._shares, 1, self._phases),
            lambda start_share: start_share <= share,
        )
        return struct((size(started_phases) - 1).alias("phase"), share.alias("share"))

    def _time(self, point: Column) -> Column:
        phase = point["phase"]
        remainder = (point["share"] - self._shares[phase]) * self._phases
        rate = self._rates[phase]
        slope = self._rates[phase + 1] - self._rates[phase]
        # Solve rate * time + slope * time ** 2 / 2 = remainder, using a form that is valid when slope is 0.
        final_rate = sqrt(greatest(rate * rate + 2 * slope * remainder, lit(0.0)))
        time = coalesce(try_divide(2 * remainder, rate + final_rate), lit(0.0))
        return struct(phase.alias("phase"), time.alias("time"))

    def _words(self, point: Column) -> Column:
        phase, time = point["phase"], point["time"]
        rate = self._all_rates[phase]
        slope = self._all_rates[phase + 1] - self._all_rates[phase]
        return (
            self._all_words[phase]
            + (rate * time + slope * time * time / 2) / self._phases
        )


def _integrate_schedules(schedules: np.ndarray) -> np.ndarray:
    """Return the cumulative integral of piecewise linear schedules at each knot, with time running from 0 to 1."""
    areas = (schedules[..., :-1] + schedules[..., 1:]) / 2
    return np.cumulative_sum(areas, axis=-1, include_initial=True) / areas.shape[-1]


def _exact_sum(column: Column) -> Column:
    """Sum doubles as decimals so that the result is independent of row order."""
    return F.sum(column.cast("decimal(38,18)")).cast("double")
