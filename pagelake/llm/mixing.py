"""Mix sources to target weights by balanced sampling, using the cube method of Deville and Tillé.

A source sampled for 1.4 epochs contributes each document once, and a second time with probability
0.4. Independent Bernoulli sampling would miss the target because long documents add variance. The
cube method instead updates all inclusion probabilities in a random walk that preserves the expected
word and document counts, until at most two probabilities remain to be rounded.

If the last undecided document is so long that rounding it would miss the target, the flight phase
is rerun on the shorter documents with a compensating probability. This works for any source size.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pagelake.llm.frames import (
    join_null_safe,
    map_slices,
    hint_shuffle_hash,
    text_hash,
    sanitize_text,
)
from pagelake.llm.words import TokenizedTexts
from pagelake.operators.groups import with_row_number
from pagelake.storage.paths import ScratchDir, stage

MAX_EPOCHS = 3
BLOCK_SIZE = 1024
TOLERANCE = 0.005

_SNAP_EPSILON = 1e-9
_UNIT_KEY = ["source", "doc_id", "text_hash"]
_IS_UNDECIDED_SQL = "chance NOT IN (0, 1)"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute each document's word count (`size`) in one scan, so planning never rereads the text.

    Rows are deduplicated by source, id and text, with the original row count in `n_rows`.
    """
    texts = docs.select(
        col("source").cast("string"), col("doc_id").cast("long"), sanitize_text()
    )
    sizes = map_slices(
        texts.select("source", "doc_id", text_hash(), "text"),
        lambda source, doc_id, digest, text: (
            source,
            doc_id,
            digest,
            TokenizedTexts.split(text).counts,
        ),
        "source string, doc_id long, text_hash binary, size long",
    )
    return stage(
        sizes.groupBy(*_UNIT_KEY, "size").agg(count("*").alias("n_rows")), "sizes"
    )


def weights_from_mapping(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a DataFrame of `source` and `weight` from a mapping."""
    rows = [(source, float(weight)) for source, weight in weights.items()]
    return spark.createDataFrame(rows, "source string, weight double")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources, sorted by code point with null last."""
    sources = sizes.select(isnull("source").alias("is_null"), "source").distinct()
    numbered = with_row_number(sources, [], ["is_null", "source"], "place")
    weights = lit([float(weight) for weight in cycle])
    return numbered.select("source", weights[col("place") % len(cycle)].alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Return each source's `source_size`, `n_units` and `target` word count.

    The budget, `share` of all words, is allocated by weight. Targets are capped at `max_epochs`
    times the source size, and the excess is redistributed to the other sources. A source without
    a positive weight gets a target of 0, and weights for a repeated source are summed.
    """
    totals = sizes.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        count("*").alias("n_units"),
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = stage(
        join_null_safe(totals, source_weights, ["source"], "left").fillna(0, "weight")
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # `scale` is words per unit of weight. It only increases, and converges once no new source is capped.
    scale, prev_scale = 0.0, -1.0
    while scale > prev_scale:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        prev_scale = scale
        if uncapped_weight:
            scale = max(
                scale, (total_words * share - (capped_words or 0)) / uncapped_weight
            )
    return sources.withColumn("target", least(weight * scale, cap)).drop("weight")


def plan_mix(
    sizes: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to the output of `compute_document_sizes`.

    `copies` is the source's sampling rate, rounded up or down. Each source's word count is within
    `tolerance` of its target, unless it has too few short documents to compensate for a long one.
    If no compensation was needed, its document count is also within two of the expected count.
    Empty documents are sampled like any other, unless their whole source is empty. Duplicate rows
    share one sampling decision, and a null source is its own group. Ties in size are broken by a
    hash of the seed and the row, so the plan is deterministic for the same rows and seed.

    A task processes about `block_size` documents of a source at a time. Undecided documents are
    regrouped into fewer blocks until the source fits into one.
    """
    if block_size < 8:
        raise ValueError("block_size must be at least 8")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    full_epochs = floor(rate + _SNAP_EPSILON)
    pending = join_null_safe(sizes, targets, ["source"]).withColumns(
        {
            "words": col("size") * col("n_rows"),
            "copies": full_epochs,
            "chance": greatest(rate - full_epochs, lit(0.0)),
        }
    )
    with ScratchDir(sizes.sparkSession, "mixing") as scratch:
        results = []
        while pending is not None:
            flight_df = _run_flight_phase(
                pending, [seed, len(results)], block_size, scratch
            )
            decided, pending = _run_landing_phase(flight_df, tolerance, scratch)
            results.append(decided)
        plan = reduce(DataFrame.unionByName, results)
        copies = (col("copies") + col("chance").cast("long")).alias("copies")
        return stage(
            plan.select(*sizes.columns, "source_size", "target", copies), "mix"
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to its `copies` in `plan`, preserving all columns."""
    keyed_docs = docs.select(
        col("source").cast("string"),
        col("doc_id").cast("long"),
        text_hash(sanitize_text()),
        struct("*").alias("row"),
    )
    copy_counts = plan.filter("copies > 0").select(*_UNIT_KEY, "copies")
    sampled = join_null_safe(keyed_docs, hint_shuffle_hash(copy_counts), _UNIT_KEY)
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _run_flight_phase(
    units: DataFrame, seeds: list[int], block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Decide all but at most one sampling unit per source, preserving its expected word count."""
    pending = units.withColumn("n_blocks", ceil(col("n_units") / block_size))
    results = []
    needs_regroup = expr(f"n_blocks > 1 AND {_IS_UNDECIDED_SQL}")
    while True:
        blocks = _run_flight_per_block(pending, [*seeds, len(results)])
        blocks, metrics = scratch.stage_and_tally(
            blocks, n_units=count_if(needs_regroup)
        )
        results.append(blocks.filter(~needs_regroup).drop("n_blocks"))
        if not metrics["n_units"]:
            return reduce(DataFrame.unionByName, results)
        n_blocks = ceil(2 * col("n_blocks") / block_size)
        pending = blocks.filter(needs_regroup).withColumn("n_blocks", n_blocks)


def _run_flight_per_block(units: DataFrame, seeds: list[int]) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("words", "ascending"), ("draw", "ascending")])
        rng = random.Random(block["draw"][0].as_py())
        probs, words, rows = (
            block[name].to_numpy() for name in ("chance", "words", "n_rows")
        )
        probs = cube_flight_phase(probs, words, rows, rng)
        if block["n_blocks"][0].as_py() == 1:
            probs = _relax_count_constraint(probs, words, rng)
        block = block.drop_columns("chance").append_column("chance", pa.array(probs))
        return block.select(columns)

    columns = units.columns
    hashed = units.withColumn("draw", xxhash64(lit(seeds), *_UNIT_KEY))
    blocks = hashed.withColumn("block", pmod("draw", "n_blocks")).groupBy(
        "source", "block"
    )
    return blocks.applyInArrow(sample_block, units.schema)


def _run_landing_phase(
    flight_df: DataFrame, tolerance: float, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame | None]:
    """Round each source's undecided unit. Return the decided units and any that need resampling.

    The unit is rounded in the direction that lets the shorter units get closest to the target.
    If both directions are equally good, its probability is rounded half up.
    """
    undecided = flight_df.filter(_IS_UNDECIDED_SQL).selectExpr(
        "source", "target", "struct(words, chance) AS last"
    )
    units = join_null_safe(flight_df.drop("target"), undecided, ["source"])
    totals = units.groupBy(undecided.columns).agg(
        expr("sum(IF(words < last.words, words, 0)) AS shorter"),
        expr("sum(IF(words < last.words OR chance < 1, words * chance, 0)) AS wanted"),
        expr("count_if(words < last.words) AS n_shorter"),
    )
    error_down, error_up = (
        f"greatest({residual} - shorter, -({residual}), target * {tolerance}D)"
        for residual in ("wanted", "wanted - last.words")
    )
    round_sql = f"double(IF({error_down} = {error_up}, last.chance >= 0.5, {error_up} < {error_down}))"
    decisions = totals.withColumn("side", expr(round_sql)).selectExpr(
        "source",
        "side",
        "n_shorter",
        f"IF(abs(side - last.chance) * last.words > target * {tolerance}D AND shorter > 0,"
        " last.words, 0) AS again_below",
        "least(greatest(try_divide(wanted - side * last.words, shorter), 0), 1) AS next_chance",
    )
    decisions, metrics = scratch.stage_and_tally(
        decisions, longest=F.max("again_below")
    )
    joined = join_null_safe(flight_df, decisions, ["source"], "left")
    resample = expr("words < nvl(again_below, 0)")
    decided = joined.filter(~resample).withColumn(
        "chance", expr(f"IF({_IS_UNDECIDED_SQL}, side, chance)")
    )
    updates = {"chance": col("next_chance"), "n_units": col("n_shorter")}
    pending = joined.filter(resample).withColumns(updates).select(flight_df.columns)
    return decided.select(flight_df.columns), pending if metrics["longest"] else None


def cube_flight_phase(
    probs: np.ndarray, words: np.ndarray, rows: np.ndarray, rng: random.Random
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, preserving their means and both weighted totals.

    Units must be sorted by word count. Each step updates the largest undecided unit while the
    others compensate, so even a very long document is balanced and only short ones need rounding.
    """
    probs = _snap_probabilities(probs)
    words = words.astype(float)
    rows = rows.astype(float)
    while len(undecided := np.flatnonzero(probs * (1 - probs))) > 2:
        variance = probs[undecided] * (1 - probs[undecided])
        counts = (rows[undecided], words[undecided])
        direction = _project_to_null_space(-1, variance, *counts)
        # Units of equal size can only compensate for each other, not for a unit of a different size.
        if direction[-1] < _SNAP_EPSILON:
            direction = _project_to_null_space(
                int(variance[:-1].argmin()), variance, *counts
            )
        probs[undecided] = _step(probs[undecided], direction, rng)
    return probs


def _relax_count_constraint(
    probs: np.ndarray, words: np.ndarray, rng: random.Random
) -> np.ndarray:
    """Decide one of the two units `cube_flight_phase` may leave, preserving only the word total."""
    probs, undecided = probs.copy(), np.flatnonzero(probs * (1 - probs))
    if len(undecided) == 2:
        sizes = words[undecided] if words[undecided].any() else np.ones(2)
        probs[undecided] = _step(probs[undecided], sizes[::-1] * [1.0, -1.0], rng)
    return probs


def _project_to_null_space(
    index: int, variance: np.ndarray, rows: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Project one unit's update onto the null space of the row and word totals, weighted by variance."""
    direction = variance * rows * (-rows[index] / (variance @ rows**2))
    direction[index] += 1
    residual = words - rows * (variance @ (rows * words) / (variance @ rows**2))
    if (squared_norm := variance @ residual**2) > 1e-24 * (variance @ words**2):
        direction -= variance * residual * (residual[index] / squared_norm)
    return direction


def _step(probs: np.ndarray, direction: np.ndarray, rng: random.Random) -> np.ndarray:
    """Take a zero-mean random step along or against `direction` until a probability reaches 0 or 1."""
    rate_to_one = direction / (1 - probs)
    rate_to_zero = direction / probs
    max_forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
    max_backward = 1 / max(rate_to_zero.max(), -rate_to_one.min())
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    return _snap_probabilities(probs + step * direction)


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    rounded = probs.round()
    return np.where(abs(probs - rounded) < _SNAP_EPSILON, abs(rounded), probs)
