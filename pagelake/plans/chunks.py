"""Build chunk tables from Python values, the keys of another table, or queued runs.

A chunk is one set of request parameters, and may span many pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    expr,
    lit,
    map_filter,
    map_keys,
    sort_array,
    when,
)
from pyspark.sql.types import VariantType

from pagelake.catalog import Schema, to_struct_type, load
from pagelake.functions.params import (
    split_variant_params,
    has_param,
    is_literal,
    is_valid_filter_key,
    literal_keys,
    get_chunk_literals,
    merge_params,
    serialize_param,
    build_param_map,
    parse_row_count_param,
    start_offset,
)
from pagelake.operators.groups import with_row_number


def format_field_list(schema: Schema) -> str:
    """Format a schema's column names as a request's comma-separated `fields` value."""
    return ",".join(to_struct_type(schema).names)


def to_chunks(
    df: DataFrame,
    chunk_id: Column | str,
    api_name: str,
    params: Mapping[str, object],
    fields: str = "",
) -> DataFrame:
    """Convert each row to a chunk. Parameter values may be string columns or Python values."""
    return df.withColumns(
        {
            "chunk_id": col(chunk_id) if isinstance(chunk_id, str) else chunk_id,
            "api_name": lit(api_name),
            "fields": lit(fields),
            "params": build_param_map(params),
            "literals": literal_keys(params),
        }
    )


def create_chunks(
    spark: SparkSession,
    api_name: str,
    param_sets: Iterable[Mapping[str, object]] = ({},),
    fields: str = "",
) -> DataFrame:
    """Create one chunk per parameter set, numbered in order. Defaults to one unfiltered chunk."""
    param_sets = list(param_sets)
    serialized = [
        [(key, serialize_param(value)) for key, value in params.items()]
        for params in param_sets
    ]
    literals = [
        [key for key, value in params.items() if is_literal(value)]
        for params in param_sets
    ]
    chunk_ids = pa.array(range(len(serialized)), pa.int64())
    arrow_table = pa.table(
        {
            "chunk_id": chunk_ids,
            "chunk_index": chunk_ids,
            "params": pa.array(serialized, pa.map_(pa.string(), pa.string())),
            "literals": pa.array(literals, pa.list_(pa.string())),
        }
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {"api_name": lit(api_name), "fields": lit(fields)}
    )


def with_base_params(
    chunks_df: DataFrame, base_params: Mapping[str, object]
) -> DataFrame:
    """Merge in `base_params` as defaults. Chunk values take precedence and types are preserved."""
    chunks_df = with_text_params(chunks_df)
    inherited_literals = array_except(literal_keys(base_params), map_keys("params"))
    return chunks_df.withColumns(
        {
            "params": merge_params(build_param_map(base_params), col("params")),
            "literals": concat(inherited_literals, get_chunk_literals(chunks_df)),
        }
    )


def resume_from_offset(chunks_df: DataFrame, offset: Column) -> DataFrame:
    """Update chunks to resume from `offset`. A null offset leaves the request unchanged.

    Each chunk's limit is reduced by the number of skipped rows.
    """
    params = col("params")
    literals = get_chunk_literals(chunks_df)
    limit = parse_row_count_param(params, "limit", literals) - (
        offset - start_offset(params, literals)
    )
    overrides = map_filter(
        build_param_map({"offset": offset, "limit": limit}), lambda _, v: v.isNotNull()
    )
    return chunks_df.withColumns(
        {
            "params": merge_params(params, overrides),
            "literals": array_union(literals, map_keys(overrides)),
        }
    )


def with_text_params(chunks_df: DataFrame) -> DataFrame:
    """Convert `map<string,variant>` `params` to strings and `literals`; keep string maps as is."""
    is_variant = isinstance(chunks_df.schema["params"].dataType.valueType, VariantType)
    return (
        chunks_df.withColumns(split_variant_params(col("params")))
        if is_variant
        else chunks_df
    )


def stringify_params(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of `column` that are valid in a list parameter."""
    return df.filter(is_valid_filter_key(col(column))).select(column).distinct()


def get_valid_keys(stocks_df: DataFrame) -> DataFrame:
    """Return the listed stocks whose code is a valid filter key."""
    return stocks_df.filter(
        (col("list_status") == "L") & is_valid_filter_key(col("ts_code"))
    )


def filter_listed_stocks(keys_df: DataFrame, column: str, size: int) -> DataFrame:
    """Split the sorted keys into batches with `batch_index`, comma-separated `keys` and `n_keys`."""
    if size < 1:
        raise ValueError("size must be at least 1")
    return (
        with_row_number(keys_df.select(column), [], [column], "_place")
        .groupBy(expr(f"_place DIV {size:d}").alias("batch_index"))
        .agg(
            array_join(sort_array(collect_list(column)), ",").alias("keys"),
            count("*").cast("int").alias("n_keys"),
        )
    )


def join_runs(
    chunks_df: DataFrame, runs_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join queued chunks to their runs, with chunk `params` overriding the run's `base_params`.

    Both must be string maps or both variant maps. Variant numbers and booleans keep their types
    when sent.
    """
    merged_params = merge_params(coalesce("base_params", create_map()), col("params"))
    joined_df = chunks_df.join(runs_df, "run_id", how).withColumn(
        "params", merged_params
    )
    return with_text_params(joined_df.drop("base_params"))


def load_queued_chunks(
    spark: SparkSession, data_dir: str, api_name: str | None = None
) -> DataFrame:
    """Load queued chunks with run options and merged `params`, optionally for one endpoint."""
    runs_df = load(spark, data_dir, "pull_runs")
    if api_name is not None:
        runs_df = runs_df.filter(col("api_name") == api_name)
    return join_runs(load(spark, data_dir, "chunks"), runs_df)


def get_param_origins(chunks_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each chunk's merged parameters with their origin: `base`, `chunk` or `override`."""
    base_params = col("base_params")
    chunk_params = col("params")
    key = col("param_key")
    origin = (
        when(~has_param(chunk_params, key), "base")
        .when(has_param(base_params, key), "override")
        .otherwise("chunk")
    )
    return (
        chunks_df.join(runs_df, "run_id")
        .select(
            "*",
            explode(merge_params(base_params, chunk_params)).alias(
                "param_key", "param_value"
            ),
        )
        .select("chunk_id", "param_key", "param_value", origin.alias("origin"))
    )
