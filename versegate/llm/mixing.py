"""Resample sources to target weights using entropy balancing.

Each document gets a sampling *rate*: its expected number of copies in the mix. The rates minimise
relative entropy from a uniform rate of 1, subject to each source meeting its target word count.
They have the form ``exp(tilt * size)``, capped at ``max_copies``, with one dual variable ``tilt``
per source. Newton's method solves for the tilts, with gradient and curvature aggregated in Spark.
The rates are then rounded to integer copy counts so that the sampled words also meet the targets.

The result is a few parameters per source that determine each document's copy count. They stay in a
DataFrame throughout, so this scales to one source per web host. A small plan table is broadcast and
no text is shuffled; above the broadcast threshold, only the text of small sources is shuffled.
"""

import math
import uuid
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_count,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from versegate.functions.hashing import SEED, text_digest, hash_uniform
from versegate.llm.batches import text_or_empty
from versegate.operators.layout import with_column_computed_once
from versegate.operators.ordering import top_n_per_group, with_running_totals
from versegate.sources.tables import create_summary_table
from versegate.sources.workspace import truncate_lineage

MAX_BROADCAST_SOURCES = 50_000
MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-6
FILL_CANDIDATES = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WEIGHT_DECIMALS = 18
_DUAL_COLUMNS = ("key", "source_size", "target", "tilt", "low", "high")

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    length_power: float = 1.0,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target``, ``rate`` and ``copies``.

    ``budget`` times the total word count is allocated across sources by ``weights``: either a
    mapping, where missing sources get weight 0, or a function that adds a ``weight`` column to the
    DataFrame of all sources (``source``, ``source_size``). Targets are capped at ``max_copies``
    times the source size, and the excess is redistributed. Rates depend on
    ``size ** length_power``: at 1, long documents are duplicated or dropped first; at 0, each
    source keeps its length distribution.

    A null source is treated as a separate source. Null or empty text has zero words and keeps one
    copy. Rows with the same ID and text get the same copy count. Empty input produces empty output.
    """
    if budget < 0 or max_copies < 1 or not 0 <= length_power <= 1:
        raise ValueError(
            "Expected budget >= 0, max_copies >= 1 and length_power in [0, 1]."
        )
    text = text_or_empty(text_col)
    metadata_col = f"own_{uuid.uuid4().hex}"
    source = col(source_col).cast("string")
    metadata = struct(
        source.alias("source"),
        regexp_count(text, lit(_WORD_PATTERN)).cast("long").alias("size"),
        hash_uniform(id_col, text, purpose="mix", seed=seed).alias("draw"),
    )
    enriched_df = with_column_computed_once(docs, metadata_col, metadata)
    planner = _MixPlanner(
        truncate_lineage(enriched_df.select(f"{metadata_col}.*")),
        max_copies,
        length_power,
    )
    planned_df = planner.attach(
        enriched_df, source, planner.plans(weights, budget), f"{metadata_col}_plan"
    )

    doc = col(metadata_col)
    plan = col(f"{metadata_col}_plan")
    rate = planner.rate(doc["size"], plan["tilt"])
    priority = _pareto_priority(rate, doc["draw"])
    rounds_up = (priority < plan["cut_off"]) | array_contains(plan["fillers"], priority)
    output_cols = {
        "size": doc["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "rate": rate,
        "copies": (floor(rate) + when(rounds_up, 1).otherwise(0)).cast("int"),
    }
    return planned_df.withColumns(output_cols).drop(
        metadata_col, f"{metadata_col}_plan"
    )


def mix(docs: DataFrame, weights: Weights, **settings) -> DataFrame:
    """Resample documents using the copy counts from ``plan_mix``, keeping their original columns."""
    row_col = f"whole_{uuid.uuid4().hex}"
    planned_df = plan_mix(docs.withColumn(row_col, struct("*")), weights, **settings)
    return planned_df.select(inline(array_repeat(row_col, col("copies"))))


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources, [], [asc_nulls_last("source")], place=lit(1)
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn("weight", lit([*map(float, weights)])[weight_index])

    return assign_weights


def allocate_capped_targets(total: float, weights_df: DataFrame) -> DataFrame:
    """Add ``target``, each row's share of ``total`` by ``weight``, capped at its ``limit``.

    Any excess is redistributed to the other rows by raising the allocation per unit of weight until
    no more rows hit their limit. Each iteration runs one aggregation, so materialise the input.
    """
    weight, limit = col("weight"), col("limit")
    unit_share, prev_n_capped = 0.0, -1
    while True:
        is_capped = unit_share * weight > limit
        n_invalid, n_capped, capped_total, uncapped_weight = weights_df.agg(
            count_if(~((weight >= 0) & (weight < math.inf))),
            count_if(is_capped),
            _deterministic_sum(when(is_capped, limit)),
            _deterministic_sum(when(~is_capped, weight), _WEIGHT_DECIMALS),
        ).first()
        if n_invalid:
            raise ValueError("Weights must be finite and not negative.")
        if n_capped <= prev_n_capped or not uncapped_weight:
            return weights_df.withColumn("target", least(unit_share * weight, limit))
        unit_share = (total - capped_total) / uncapped_weight
        prev_n_capped = n_capped


class _MixPlanner:
    """Computes per-source sampling plans from document metadata (``source``, ``size``, ``draw``)."""

    def __init__(self, docs: DataFrame, max_copies: int, length_power: float):
        self._docs = docs
        self._max_copies = max_copies
        self._length_power = length_power
        # Documents with the same source and size share a rate, so Newton's method only needs counts.
        lengths_df = docs.groupBy("source", "size").count()
        self._lengths = truncate_lineage(
            lengths_df.withColumn("words", col("size") * col("count"))
        )
        self._sources = truncate_lineage(self._summaries())
        totals_df = self._sources.agg(count("*"), F.sum("n_docs"), F.sum("source_size"))
        self._n_sources, self._n_docs, self._n_words = totals_df.fillna(0).first()

    def rate(self, size: Column, tilt: Column) -> Column:
        """Return a document's expected number of copies."""
        capped_rate = least(exp(tilt * self._lever(size)), lit(float(self._max_copies)))
        return when(size > 0, capped_rate).otherwise(1.0)

    def plans(self, weights: Weights, budget: float) -> DataFrame:
        """Return ``source_size``, ``target``, ``tilt`` and rounding parameters for each ``key``."""
        solution_df = self._solve(
            allocate_capped_targets(budget * self._n_words, self._claims(weights))
        )
        plans_df = solution_df.select("key", "source_size", "target", "tilt")
        plans_df = plans_df.join(self._roundings(solution_df), "key", "left")
        return truncate_lineage(plans_df.fillna({"cut_off": math.inf}))

    def attach(
        self, rows: DataFrame, source: Column, table: DataFrame, name: str
    ) -> DataFrame:
        """Join a lookup table with one ``key`` per source onto ``rows`` as struct column ``name``.

        If there are too many sources to broadcast, only hot keys (over ``1 / MAX_BROADCAST_SOURCES``
        of all documents) are broadcast. The remaining keys are not skewed and use a shuffle join.
        """

        def join_lookup(
            df: DataFrame, lookup_df: DataFrame, how: str = "inner"
        ) -> DataFrame:
            lookup_df = lookup_df.select(struct(*table.columns).alias(name))
            return df.join(lookup_df, _source_join_key(source) == col(name)["key"], how)

        if self._n_sources <= MAX_BROADCAST_SOURCES:
            return join_lookup(rows, broadcast(table))
        hot_keys_df = self._sources.where(
            col("n_docs") * MAX_BROADCAST_SOURCES > self._n_docs
        )
        hot_lookup_df = broadcast(table.join(hot_keys_df, "key", "left_semi"))
        return join_lookup(rows, hot_lookup_df).union(
            join_lookup(join_lookup(rows, hot_lookup_df, "left_anti"), table)
        )

    def _lever(self, size: Column) -> Column:
        return when(size > 0, F.pow(size, self._length_power))

    def _summaries(self) -> DataFrame:
        length_factor = self._lever(col("size"))
        totals_df = self._lengths.groupBy("source").agg(
            F.sum("count").alias("n_docs"),
            F.sum("words").alias("source_size"),
            F.min(length_factor).alias("shortest"),
            F.max(length_factor).alias("longest"),
            try_divide(
                F.sum("words"), _deterministic_sum(col("words") / length_factor)
            ).alias("typical"),
        )
        return totals_df.fillna(1.0).withColumn("key", _source_join_key(col("source")))

    def _claims(self, weights: Weights) -> DataFrame:
        if callable(weights):
            weighted_df = weights(self._sources)
        else:
            records = [
                {"source": name, "weight": float(weight)}
                for name, weight in weights.items()
            ]
            lookup_df = create_summary_table(
                self._docs.sparkSession, records, "source string, weight double"
            )
            lookup_df = lookup_df.select(
                _source_join_key(col("source")).alias("key"), "weight"
            )
            weighted_df = self._sources.join(lookup_df, "key", "left")
        weight = coalesce(col("weight").cast("double"), lit(0.0))
        limit = self._max_copies * col("source_size")
        return truncate_lineage(
            weighted_df.withColumns({"weight": weight, "limit": limit})
        )

    def _solve(self, sources: DataFrame) -> DataFrame:
        """Solve for each source's ``tilt`` and word deficit (``missing``) if all rates round down."""
        duals_df = self._first_guesses(sources)
        for _ in range(MAX_NEWTON_STEPS):
            duals_df = truncate_lineage(
                self._newton_step(duals_df.select(*_DUAL_COLUMNS))
            )
            if not duals_df.where("is_open").count():
                return duals_df
        raise ArithmeticError(f"The rates did not settle in {MAX_NEWTON_STEPS} steps.")

    def _first_guesses(self, sources: DataFrame) -> DataFrame:
        """Initialise each source's ``tilt``, with ``low`` and ``high`` bracketing the solution."""
        target = col("target")
        size = col("source_size")
        log_ratio = coalesce(log(try_divide(target, size)), lit(0.0))
        inner_bound = log_ratio / col("longest")
        outer_bound = when(log_ratio > 0, math.log(self._max_copies)).otherwise(
            log_ratio
        ) / col("shortest")
        low = least(inner_bound, outer_bound)
        high = greatest(inner_bound, outer_bound)
        tilt = (
            when(target == 0, -math.inf)
            .when(target >= self._max_copies * size, math.inf)
            .otherwise(least(greatest(log_ratio / col("typical"), low), high))
        )
        return sources.withColumns({"tilt": tilt, "low": low, "high": high})

    def _newton_step(self, duals_df: DataFrame) -> DataFrame:
        """Update the tilt of each source that has not yet converged to its target (``is_open``).

        Each document belongs to one source, so the dual's Hessian is diagonal. A step that leaves
        the bracketing interval falls back to the interval's geometric midpoint.
        """
        size, words, tilt, target = map(col, ("size", "words", "tilt", "target"))
        rate = self.rate(size, tilt)
        slope = when(rate < self._max_copies, rate * self._lever(size))
        lengths_df = self.attach(self._lengths, col("source"), duals_df, "dual")
        sums_df = (
            lengths_df.select(size, words, "dual.*")
            .groupBy(*_DUAL_COLUMNS)
            .agg(
                (_deterministic_sum(words * rate) - target).alias("gradient"),
                _deterministic_sum(words * slope).alias("curvature"),
                (target - _deterministic_sum(words * floor(rate))).alias("missing"),
            )
        )

        gradient = col("gradient")
        needs_update = F.abs(gradient) > TOLERANCE * greatest("source_size", lit(1))
        low = when(gradient < 0, tilt).otherwise(col("low"))
        high = when(gradient > 0, tilt).otherwise(col("high"))
        newton_tilt = tilt - gradient / greatest("curvature", lit(TOLERANCE))
        next_tilt = (
            when(~needs_update, tilt)
            .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
            .otherwise(signum(tilt) * sqrt(low * high))
        )
        return sums_df.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "is_open": needs_update}
        )

    def _roundings(self, solution_df: DataFrame) -> DataFrame:
        """Find the priorities that round up per source: all below ``cut_off``, plus ``fillers``.

        Running totals are computed in slices, so a source of any size is distributed across tasks.
        """
        docs = self.attach(self._docs, col("source"), solution_df, "plan")
        priority = _pareto_priority(
            self.rate(col("size"), col("plan.tilt")), col("draw")
        ).alias("turn")
        eligible_df = docs.select("plan.key", "plan.missing", "size", priority).dropna()
        priorities_df = eligible_df.groupBy("key", "missing", "turn").agg(
            F.sum("size").alias("words")
        )
        priorities_df = with_running_totals(
            priorities_df, ["key"], [col("turn")], so_far=col("words")
        )
        overshoot = col("so_far") - col("missing")
        flagged_df = priorities_df.withColumn("fits", overshoot <= 0)
        candidates = top_n_per_group(
            flagged_df, ["key", "fits"], [F.abs(overshoot)], FILL_CANDIDATES
        )
        schema = "key binary, cut_off double, fillers array<double>"
        return candidates.groupBy("key").applyInPandas(_select_extra_copies, schema)


def _source_join_key(source: Column) -> Column:
    """Return a non-null join key for a source, no longer than a digest."""
    return coalesce(text_digest(source), lit(b""))


def _pareto_priority(rate: Column, uniform_draw: Column) -> Column:
    """Return a document's priority for an extra copy, or null if its rate is an integer.

    This is Pareto sampling: selecting the lowest values rounds each rate up with probability
    approximately equal to its fractional part.
    """
    fraction = rate - floor(rate)
    return try_divide(uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction)


def _select_extra_copies(candidates: pd.DataFrame) -> pd.DataFrame:
    """Select extra copies among candidates near the point where a source's word deficit is covered.

    Candidates that fit are selected greedily in priority order. If preselecting one of the skipped
    candidates gets closer to the target, that selection is used instead.
    """
    sorted_pdf = candidates.sort_values("turn")
    priorities = sorted_pdf["turn"].tolist()
    word_counts = sorted_pdf["words"].tolist()
    first_row = next(sorted_pdf.itertuples())

    def fill_greedily(preselected: set[int]) -> tuple[float, set[int]]:
        deficit = (
            first_row.missing
            - first_row.so_far
            + first_row.words
            - sum(word_counts[i] for i in preselected)
        )
        selected = set(preselected)
        for i, size in enumerate(word_counts):
            if i not in selected and size <= deficit:
                selected.add(i)
                deficit -= size
        return abs(deficit), selected

    baseline = fill_greedily(set())
    alternatives = (
        fill_greedily({i}) for i in range(len(word_counts)) if i not in baseline[1]
    )
    _, selected = min([baseline, *alternatives], key=lambda result: result[0])
    cut_off = next(
        (priority for i, priority in enumerate(priorities) if i not in selected),
        math.inf,
    )
    extra_priorities = [
        priorities[i] for i in sorted(selected) if priorities[i] > cut_off
    ]
    return pd.DataFrame(
        {"key": [first_row.key], "cut_off": [cut_off], "fillers": [extra_priorities]}
    )


def _deterministic_sum(values: Column, scale: int = 6) -> Column:
    """Sum as decimals so the result is independent of row order and runs are reproducible."""
    return coalesce(
        F.sum(values.cast(f"decimal(38, {scale})")).cast("double"), lit(0.0)
    )
