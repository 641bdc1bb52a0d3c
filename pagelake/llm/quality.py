"""Reject documents whose text statistics are outliers for their language and source.

Two fixed rules apply first: a minimum word count and a maximum share of repeated text. Documents
that pass are scored by their robust Mahalanobis distance, which needs no threshold per statistic
or per language. Everything here runs in the JVM, as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode,
    product,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pagelake.llm.frames import sanitize_text
from pagelake.llm.robust import (
    mixture_moment_aggs,
    chi_square_quantile,
    estimate_from_moments,
    compute_inlier_moments,
    squared_mahalanobis,
)
from pagelake.llm.words import WORD_PATTERN, split_words
from pagelake.storage.paths import ScratchDir, stage, stage_and_tally

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
FALSE_POSITIVE_RATE = 1e-9
# A cohort of this size (five documents per feature) gives its own estimate a weight of 0.5.
SHRINKAGE_PRIOR_COUNT = 35

# Each feature: a count column, a variance-stabilizing transform, and the count's smallest step.
FEATURES = [
    ("word_chars", "ln({} / n_words)", 1),
    ("n_symbols", "sqrt({} / word_chars)", 1),
    ("n_capitals", "sqrt({} / word_chars)", 1),
    ("n_punctuation", "sqrt({} / word_chars)", 1),
    ("n_stutters", "{} / n_words", 1),
    ("n_dup_lines", "{} / n_lines", 1),
    ("n_repeat_words", "{} / n_words", 2 * REPEAT_WINDOW),
]

_ROUNDING_DIGITS = 6


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and these counts over the full text (0 for a null text).

    - `n_words`, and `word_chars`, the code points in those words;
    - among those code points, `n_symbols` (any of `#*$%&|<>`), `n_capitals`, and `n_punctuation`
      (anything but letters and digits);
    - `n_stutters`, the words that repeat the previous word;
    - `n_lines` that contain a word, of which `n_dup_lines` duplicate an earlier line;
    - `n_repeat_words`, the words covered by a 5-gram that occurs more than once in the text.
    """
    words = col("words")
    ngrams = col("grams")
    sorted_ngrams = col("ordered")
    ngram_count = size(words) - REPEAT_WINDOW + 1

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = get(sorted_ngrams, index - 1)
        next_entry = get(sorted_ngrams, index + 1)
        return (entry["gram"] == prev_entry["gram"]) | (
            entry["gram"] == next_entry["gram"]
        )

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    # Store each array in its own column; otherwise a lambda would recompute it for every element.
    indexed_ngrams = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("gram"), i.alias("start"))
    )
    all_ngrams = when(
        ngram_count > 1, transform(sequence(lit(1), ngram_count), build_ngram)
    )
    tokenized = (
        docs.select("doc_id", "lang", "source", sanitize_text())
        .withColumn("words", split_words("text"))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("grams", all_ngrams)
        .withColumn(
            "ordered", when(_count_duplicates(ngrams) > 0, sort_array(indexed_ngrams))
        )
    )
    repeat_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
    repeat_positions = flatten(
        transform(repeat_starts, lambda i: sequence(i, i + REPEAT_WINDOW - 1))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": _count_duplicates(col("lines")),
        "n_repeat_words": coalesce(
            array_size(array_distinct(repeat_positions)), lit(0)
        ),
        "n_lines": size("lines"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_punctuation": count_matches(r"[^a-z\x20\x09-\x0D\p{L}\p{M}\p{N}]"),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("doc_id", "lang", "source", *count_cols)


def assess_quality(
    docs: DataFrame,
    prior_count: float = SHRINKAGE_PRIOR_COUNT,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return the output of `compute_text_statistics` with `base_failed`, `distance` and `kept`.

    A row fails the base rules if it has fewer than 10 words or over 20% of them are repeated, and
    then has a null distance. Every other row is compared with its language and source cohort. An
    estimate from n documents has weight n^2 / (n^2 + `prior_count`^2) and is shrunk toward the
    language estimate, which in turn is shrunk toward the corpus estimate. If even the corpus is
    too small, distances shrink toward 0.

    Null is treated as a distinct language or source, and duplicate rows all count. A row is kept
    if its distance is at most `distance_limit`.
    """
    is_too_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    flagged = compute_text_statistics(docs).withColumn(
        "base_failed", is_too_short | is_repetitive
    )

    # A feature's resolution is limited to one step of its count in a text of typical length.
    feature_exprs = [template.format(column) for column, template, _ in FEATURES]
    incremented_exprs = [
        template.format(f"({column} + {step})") for column, template, step in FEATURES
    ]
    steps = array(
        *[
            _geometric_mean(f"{after} - {before}")
            for before, after in zip(feature_exprs, incremented_exprs)
        ]
    )
    stats, geo_means = stage_and_tally(
        flagged, "statistics", steps=steps, words=_geometric_mean("n_words")
    )

    feature_vector = when(~col("base_failed"), array(*map(F.expr, feature_exprs)))
    features = stats.withColumns({"x": feature_vector, "cohorts": _cohort_ids()})
    members = features.filter("NOT base_failed").withColumn(
        "cohort", explode("cohorts")
    )
    with ScratchDir(docs.sparkSession, "quality") as scratch:
        moments = compute_inlier_moments(
            scratch.stage(members.select("cohort", "x")), geo_means["steps"]
        )
    blended_moments = _blend_cohort_moments(
        features.select("cohorts").distinct(), moments, prior_count
    )
    models = stage(
        estimate_from_moments(
            blended_moments, geo_means["steps"], ["cohorts", "trust"]
        ),
        "models",
    )

    # The features of a text of typical length have twice the variance of a long text's.
    length_weight = col("n_words") / (col("n_words") + geo_means["words"])
    distance = sqrt(squared_mahalanobis(len(FEATURES)) * length_weight * col("trust"))
    rounded_distance = when(
        ~col("base_failed"), F.round(distance, _ROUNDING_DIGITS)
    ).alias("distance")
    scored = features.join(models, "cohorts", "left").select(
        *stats.columns, rounded_distance
    )
    is_inlier = col("distance") <= distance_limit(false_positive_rate)
    return scored.withColumn("kept", is_inlier.eqNullSafe(True))


def distance_limit(false_positive_rate: float = FALSE_POSITIVE_RATE) -> float:
    """Return the distance cutoff giving `false_positive_rate` for normally distributed features."""
    return round(
        chi_square_quantile(1 - false_positive_rate, len(FEATURES)) ** 0.5,
        _ROUNDING_DIGITS,
    )


def _geometric_mean(expr: str) -> Column:
    """Return the geometric mean over the rows that pass the base rules, or 1 if there are none."""
    return F.expr(f"exp(nvl(avg(IF(base_failed, NULL, ln({expr}))), 0))")


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _cohort_ids() -> Column:
    """Return the ids of a row's cohorts, from the narrowest to the whole corpus."""
    grouping_sets = (["lang", "source"], ["lang"], [])
    return array(
        *[xxhash64(to_json(struct(lit(len(cols)), *cols))) for cols in grouping_sets]
    )


def _blend_cohort_moments(
    cohort_lists: DataFrame, moments: DataFrame, prior_count: float
) -> DataFrame:
    """Return the mixture moments and total weight (`trust`) for each list of `cohorts`."""
    narrower_levels = Window.partitionBy("cohorts").orderBy("level").rowsBetween(-2, -1)
    shrinkage = 1 / (1 + (col("n") / prior_count) ** 2)
    return (
        cohort_lists.select("cohorts", posexplode("cohorts").alias("level", "cohort"))
        .join(moments, "cohort")
        .withColumn(
            "weight",
            (1 - shrinkage)
            * coalesce(product(shrinkage).over(narrower_levels), lit(1)),
        )
        .groupBy("cohorts")
        .agg(
            F.sum("weight").alias("trust"),
            *mixture_moment_aggs(len(FEATURES), "weight"),
        )
    )
