"""Schema inference, field coverage and schema drift detection for landed pages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from pagelake.functions.params import members
from pagelake.landing.decode import decode, decode_status
from pagelake.landing.items import summarize_fields
from pagelake.landing.pages import ARRIVAL_ORDER, PAGE_KEY
from pagelake.operators.groups import join_summary, get_latest_by
from pagelake.storage.paths import stage

INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

# One bit flag per JSON type, so that the types of any set of cells can be aggregated with bit_or.
_INTEGER = 1
_OTHER_NUMBER = 2
_BOOLEAN = 4
_OTHER = 8
# Metadata key for an all-null field, whose inferred type is only a placeholder.
_UNKNOWN_TYPE = "unseen"


def infer_types(responses: DataFrame) -> DataFrame:
    """Infer one type per `api_name` and `field_name` from all landed cells.

    `n_values` counts the non-null cells, `n_chunks_differing` the chunks whose cells alone would
    give a different type, and `field_index` is the field's lowest index in any page.
    Cells are exploded and partially aggregated in generated code, in the stage that reads the
    response, so that only a few numbers per field are shuffled.
    """
    cells = (
        decode(responses, "variant")
        .select("*", posexplode("fields").alias("field_index", "field_name"))
        .filter("array_position(fields, field_name) = field_index + 1")
        .select("*", posexplode_outer("items").alias("item_index", "item"))
        .withColumn("cell_type", expr("schema_of_variant(get(item, field_index))"))
    )
    type_flag = _variant_type_flag(col("cell_type"))
    n_copies = count_if(zeroifnull("item_index") == 0)
    per_chunk = (
        cells.withColumn("kind", type_flag)
        .groupBy("api_name", "chunk_id", "response_id", "field_name", "field_index")
        .agg(
            bit_or("kind").alias("kinds"), (count("kind") / n_copies).alias("n_values")
        )
        .groupBy("api_name", "field_name", "chunk_id")
        .agg(
            bit_or("kinds").alias("kinds"),
            F.sum(col("n_values").cast("long")).alias("n_values"),
            F.min("field_index").alias("field_index"),
        )
        .withColumn(
            "chunk_type", when(col("n_values") > 0, _resolve_type_name(col("kinds")))
        )
    )
    type_counts = [
        (lit(name), count_if(col("chunk_type") == name)) for name in INFERRED_TYPES
    ]
    inferred = _resolve_type_name(bit_or("kinds"))
    n_matching = create_map(*[column for pair in type_counts for column in pair])[
        inferred
    ]
    return per_chunk.groupBy("api_name", "field_name").agg(
        inferred.alias("inferred_type"),
        F.sum("n_values").alias("n_values"),
        (count("chunk_type") - n_matching).alias("n_chunks_differing"),
        F.min("field_index").alias("field_index"),
    )


def _variant_type_flag(variant_type: Column) -> Column:
    return (
        when(
            variant_type.startswith("DECIMAL") | (variant_type == "DOUBLE"),
            _OTHER_NUMBER,
        )
        .when(variant_type == "BIGINT", _INTEGER)
        .when(variant_type == "BOOLEAN", _BOOLEAN)
        .when(variant_type != "VOID", _OTHER)
    )


def _resolve_type_name(type_flags: Column) -> Column:
    return (
        when(type_flags == _INTEGER, "bigint")
        .when(type_flags.isin(_OTHER_NUMBER, _INTEGER | _OTHER_NUMBER), "double")
        .when(type_flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def build_inferred_schema(inferred_types: DataFrame, api_name: str) -> StructType:
    """Build one endpoint's schema from the output of `infer_types`, for use with `to_rows`."""
    fields = inferred_types.filter(col("api_name") == api_name).collect()
    fields.sort(key=lambda field: (field.field_index, field.field_name))
    schema = StructType()
    for field in fields:
        metadata = {} if field.n_values else {_UNKNOWN_TYPE: True}
        schema.add(
            field.field_name, INFERRED_TYPES[field.inferred_type], metadata=metadata
        )
    return schema


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge inferred schemas, widening types as if inferring from all of their pages at once."""
    types_by_field: dict[str, set[DataType]] = defaultdict(set)
    for field in (field for schema in schemas for field in schema):
        types_by_field[field.name] |= (
            set() if _UNKNOWN_TYPE in field.metadata else {field.dataType}
        )
    merged = StructType()
    for name, types in types_by_field.items():
        common_type = (
            DoubleType() if types == {LongType(), DoubleType()} else StringType()
        )
        metadata = {} if types else {_UNKNOWN_TYPE: True}
        merged.add(
            name, types.pop() if len(types) == 1 else common_type, metadata=metadata
        )
    return merged


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to a wider schema, filling missing columns with nulls."""
    existing = {name: df[index] for index, name in enumerate(df.columns)}
    columns = [
        existing.get(field.name, lit(None)).cast(field.dataType) for field in schema
    ]
    return df.select(columns).toDF(*schema.names)


def compute_field_coverage(
    runs: DataFrame, chunks: DataFrame, responses: DataFrame
) -> DataFrame:
    """For each field that a run selects, count the pages that list it and its non-null values.

    A run with an empty field list uses the service defaults, so every returned field is included.
    """
    non_null_counts = summarize_fields(lambda cells: size(array_compact(cells))).alias(
        "described"
    )
    received = (
        get_latest_by(
            decode(responses).select(*PAGE_KEY, *ARRIVAL_ORDER, non_null_counts),
            PAGE_KEY,
            ARRIVAL_ORDER,
        )
        .select("chunk_id", inline("described"))
        .groupBy("chunk_id", "field_name")
        .agg(count("*").alias("n_pages"), F.sum("summary").alias("n_values"))
        .join(chunks.select("chunk_id", "run_id"), "chunk_id")
        .groupBy("run_id", "field_name")
        .agg(F.sum("n_pages").alias("n_pages"), F.sum("n_values").alias("n_values"))
        .join(runs.selectExpr("run_id", "fields = '' AS selected"), "run_id")
    )
    names = explode(array_remove(members(col("fields")), ""))
    requested = runs.select(
        "run_id", names.alias("field_name"), lit(True).alias("selected")
    )
    return (
        received.unionByName(requested, allowMissingColumns=True)
        .groupBy("run_id", "field_name")
        .agg(
            expr("nvl(sum(n_pages), 0) AS n_pages"),
            expr("nvl(sum(n_values), 0) AS n_values"),
            bool_or("selected").alias("selected"),
        )
        .filter("selected")
        .drop("selected")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the pages whose field list differs from that of their chunk's first page.

    `shifted` marks those where appending by position would put values in the wrong column.
    """
    field_lists = decode_status(responses).select(
        *PAGE_KEY, *ARRIVAL_ORDER, "fields", "n_rows"
    )
    pages = stage(
        get_latest_by(field_lists, PAGE_KEY, ARRIVAL_ORDER).filter(
            "array_size(fields) > 0"
        ),
        "field-lists",
    )
    baselines = pages.groupBy("chunk_id").agg(
        min_by("fields", "page_offset").alias("baseline")
    )
    return (
        join_summary(pages, baselines, ["chunk_id"])
        .filter("fields != baseline")
        .selectExpr(
            *PAGE_KEY,
            "array_join(sort_array(array_except(fields, baseline)), ',') AS added_fields",
            "array_join(sort_array(array_except(baseline, fields)), ',') AS missing_fields",
            "slice(fields, 1, size(baseline)) != slice(baseline, 1, size(fields)) AS shifted",
            "n_rows",
        )
    )
