"""Resample sources to target weights with pivotal sampling (dependent rounding), using only built-in Spark functions.

A source's sampling rate is its target divided by its size. At a rate of 1.4, each document is included once and has a
0.4 probability of an extra copy. Independent draws would miss the target because of sampling variance. Instead, the
pivotal method of Deville and Tillé (1998) pairs documents and transfers mass (expected word count) between them in
a random direction until one is selected or rejected. This preserves their inclusion probabilities and total mass. The
undecided document advances through a tree of small groups until only one document per source is left to round.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.llm.workers import make_temp_column_name
from loadledger.session import Workspace, materialize
from loadledger.skew import broadcast_if_small

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return the per-row sampling plan: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts, split on ASCII whitespace, and the mix targets the total size of ``docs``. ``weights`` is
    either a mapping from source to weight, defaulting to 0, or a sequence assigned round-robin to the sources in code
    point order, nulls last. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed
    to the other sources by weight. Each source's sampled word count is within half a document of its target. The
    result depends on ``seed``, but not on row order or partitioning.

    Null is treated as a regular source. Null or empty text has size 0 and is never sampled. Rows with the same source,
    ``doc_id`` and text are sampled as one document and get the same copy count; rows that only share an id, or have a
    null id, are sampled separately. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    return _build_mix_plan(docs, weights, max_copies, seed, fan_in).drop("ticket")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated according to its ``plan_mix`` copy count."""
    source_col, key_col, copies_col = (make_temp_column_name() for _ in range(3))
    plan = _build_mix_plan(docs, weights, max_copies, seed, fan_in).where(
        F.col("copies") > 0
    )
    plan = broadcast_if_small(
        plan.select("source", "ticket", "copies")
        .distinct()
        .toDF(source_col, key_col, copies_col)
    )
    condition = F.col("source").cast("string").eqNullSafe(F.col(source_col)) & (
        _sampling_key(seed) == F.col(key_col)
    )
    sampled = docs.where(F.col("text").rlike(_WORD)).join(plan, condition)
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(source_col, key_col, copies_col)


def compute_source_targets(
    sizes: DataFrame, weights: Weights, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count from a DataFrame with one ``source_size`` row per ``source``.

    Uses water-filling: each target is a common level times the source's weight, limited by its cap. With sources sorted
    by when they reach their cap, each number of capped sources implies a level. The highest allocates the full budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    sources = sizes.withColumn("weight", _source_weight(weights))
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum(size).over(full_window) - F.coalesce(
        F.sum(cap).over(preceding_window), F.lit(0)
    )
    weight_left = F.sum(weight).over(full_window) - F.coalesce(
        F.sum(weight).over(preceding_window), F.lit(0)
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, F.try_divide(words_left, weight_left)).otherwise(0)
    )
    return levels.select(
        "source",
        size,
        F.least(cap, weight * F.max("level").over(full_window)).alias("target"),
    )


def _build_mix_plan(
    docs: DataFrame, weights: Weights, max_copies: int, seed: int, fan_in: int
) -> DataFrame:
    if fan_in < 2:
        raise ValueError(f"fan_in is {fan_in}; expected at least 2")
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast(
        "bigint"
    )
    columns = (
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
        _sampling_key(seed).alias("ticket"),
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.keep(docs.select(*columns), "sizes")
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
        totals = workspace.keep(totals, "totals")
        targets = workspace.keep(
            compute_source_targets(totals, weights, max_copies), "targets"
        )
        rows = _join_by_source(doc_sizes, broadcast_if_small(targets))
        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        units = rows.where(rate % 1 > 0).groupBy("source", "ticket")
        undecided = units.agg(
            F.sum("size").alias("size"), (F.sum("size") * F.max(rate % 1)).alias("mass")
        )
        selected = _pivotal_sample(
            undecided, totals.agg(F.max("rows")).first()[0] or 1, fan_in, workspace
        )
        rows = _join_by_source(rows, selected.withColumn("extra", F.lit(1)), "ticket")
        copies = (
            F.floor(rate)
            + F.when(F.col("size") > 0, F.coalesce("extra", F.lit(0))).otherwise(0)
        ).cast("int")
        return materialize(rows.withColumn("copies", copies).drop("extra"), "mix-plan")


def _pivotal_sample(
    undecided: DataFrame, max_source_rows: int, fan_in: int, workspace: Workspace
) -> DataFrame:
    """Return ``source`` and ``ticket`` for documents given an extra copy, whose expected word count is ``mass``."""
    selections, n_groups = [], max_source_rows
    while not selections or n_groups > 1:
        n_groups = math.ceil(n_groups / fan_in)
        group_id = F.pmod(F.xxhash64("ticket", F.lit(n_groups)), F.lit(n_groups))
        candidates = F.sort_array(
            F.collect_list(F.struct("ticket", "size", "mass"))
        ).alias("entrants")
        groups = undecided.groupBy("source", group_id).agg(candidates)
        results = workspace.keep(
            groups.select("source", _sample_group(F.col("entrants")).alias("end")),
            f"groups-{n_groups}",
        )
        selections.append(
            results.select("source", F.explode("end.winners").alias("ticket"))
        )
        undecided = results.select("source", "end.pivot.*")
    selections.append(
        undecided.where(2 * F.col("mass") >= F.col("size")).select("source", "ticket")
    )
    return reduce(DataFrame.union, selections)


def _sample_group(candidates: Column) -> Column:
    """Run sequential pivotal sampling on a group. Return the selected keys (``winners``) and undecided ``pivot``."""
    initial_state = F.struct(
        candidates[0].alias("pivot"), F.array().cast("array<bigint>").alias("winners")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    pivot, selected = state["pivot"], state["winners"]
    total_mass = pivot["mass"] + challenger["mass"]

    def build_state(unit: Column, mass: Column, selected_keys: Column) -> Column:
        fields = (
            unit["ticket"].alias("ticket"),
            unit["size"].alias("size"),
            mass.alias("mass"),
        )
        return F.struct(
            F.struct(*fields).alias("pivot"), selected_keys.alias("winners")
        )

    def transfer_mass(src: Column, dst: Column) -> Column:
        saturated_state = build_state(
            src, total_mass - dst["size"], F.array_append(selected, dst["ticket"])
        )
        return F.when(total_mass >= dst["size"], saturated_state).otherwise(
            build_state(dst, total_mass, selected)
        )

    gain = F.least(pivot["size"] - pivot["mass"], challenger["mass"])
    loss = F.least(challenger["size"] - challenger["mass"], pivot["mass"])
    # Each pair occurs at most once, so hashing its sampling keys gives an independent draw. The transfer probabilities
    # keep the expected change in mass at 0.
    draw = F.shiftrightunsigned(
        F.xxhash64(pivot["ticket"], challenger["ticket"]), 11
    ) / float(2**53)
    return F.when(
        draw * (gain + loss) < loss, transfer_mass(challenger, pivot)
    ).otherwise(transfer_mass(pivot, challenger))


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError(
            f"weights are {weights!r}; expected at least one, and none below 0"
        )
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(item)
            for pair in zip(weights, values, strict=True)
            if pair[0] is not None
            for item in pair
        ]
        weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string,double>"), F.col("source")
        )
        return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
            F.coalesce(weight, F.lit(0.0))
        )
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(F.lit(values), source_index % len(values))


def _join_by_source(df: DataFrame, lookup: DataFrame, *extra_keys: str) -> DataFrame:
    """Left join on ``source`` and any extra join keys using null-safe equality."""
    aliases = {key: f"other_{key}" for key in ("source", *extra_keys)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )
