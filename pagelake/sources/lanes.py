"""Assign pages to workers.

A lane is the sequence of a chunk's pages that one worker fetches. The `_lane` struct column has
the fields of `fetch.Lane`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from pagelake.functions.params import (
    get_chunk_literals,
    parse_row_count_param,
    start_offset,
)
from pagelake.sources.options import ScanOptions
from pagelake.sources.pacing import allocate_quotas

# Each new lane may waste a request past the end of the data, so cap the fan-out per split. A
# chunk only scales out to many workers if it is large enough to split repeatedly.
MAX_FAN_OUT = 16
_MAX_PAGE_SIZE = 999_999_999

# Every chunk starts on one worker, so a single-page chunk costs only one request.
_INITIAL_LANE_SQL = """
    struct(
        api_name, fields, params, _literals AS literals, _account AS account_id,
        bigint(NULL) AS share, _turn AS turn,
        IF(_size = 0 AND _paging = 'parallel', 'adaptive', _paging) AS paging,
        _size AS size, _start AS start, _limit AS limit,
        IF(_paging = 'single', NULL, try_add(_start, least(_limit, _max_pages * nullif(_size, 0))))
            AS stop,
        _start AS offset, IF(_size > 0 AND _paging = 'parallel', _start, NULL) AS origin,
        1 AS n_lanes,
        _start + nullif(_size, 0) * CASE
            WHEN _paging = 'parallel' THEN 1
            WHEN _paging IN ('adaptive', 'strided') THEN {split_after:d}
        END AS split_at
    )
"""


def init_lanes(chunks: DataFrame, options: ScanOptions) -> DataFrame:
    """Add each chunk's initial `_lane`, configured from its columns with `options` as defaults."""

    def get_setting(name: str, data_type: str = "long") -> Column:
        default = lit(getattr(options, name, None))
        return (coalesce(name, default) if name in chunks.columns else default).cast(
            data_type
        )

    literals = get_chunk_literals(chunks)
    group_position = lit(None)
    if "stop_group" in chunks.columns:
        group_position = expr(
            "nvl2(stop_group, array(xxhash64(stop_group), nvl(chunk_index, 0)), NULL)"
        )
    settings = {
        "_turn": group_position.cast("array<long>"),
        "_literals": literals,
        "_account": get_setting("account_id"),
        "_paging": get_setting("paging", "string"),
        "_size": least(greatest(get_setting("page_size"), lit(0)), lit(_MAX_PAGE_SIZE)),
        "_max_pages": get_setting("max_pages"),
        "_start": start_offset(col("params"), literals),
        "_limit": parse_row_count_param(col("params"), "limit", literals),
    }
    lane = expr(_INITIAL_LANE_SQL.format(split_after=options.split_after))
    lanes = chunks.withColumns(settings).withColumn("_lane", lane).drop(*settings)
    has_quota = options.quota > 0 or "quota" in chunks.columns
    return lanes.withColumn("_quota", get_setting("quota")) if has_quota else lanes


def _split_long_lanes(lanes: DataFrame, options: ScanOptions) -> DataFrame:
    """Split each lane that has reached `split_at`, distributing its remaining pages round-robin.

    Lanes that would start at or after the chunk's `stop` are dropped, as they would only take up
    a share of the quota.
    """
    workers, lane = options.workers, col("_lane")
    should_split = "_lane.offset >= _lane.split_at"
    fan_out = f"IF({should_split}, least(int(ceil({workers} / _lane.n_lanes)), {MAX_FAN_OUT}), 1)"
    n_lanes = f"_lane.n_lanes * {fan_out}"
    offset = "_lane.offset + _lane.size * _lane.n_lanes * _branch"
    next_split = f"{offset} + _lane.size * {n_lanes} * {options.split_after:d}"
    child_lane = (
        lane.withField("origin", expr("nvl(_lane.origin, _lane.offset)"))
        .withField("offset", expr(offset))
        .withField("n_lanes", expr(n_lanes))
        .withField("split_at", expr(f"IF({n_lanes} < {workers}, {next_split}, NULL)"))
    )
    return (
        lanes.selectExpr("*", f"explode(sequence(0, {fan_out} - 1)) AS _branch")
        .withColumn("_lane", when(expr(should_split), child_lane).otherwise(lane))
        .filter("(_lane.offset >= _lane.stop) IS NOT TRUE")
        .drop("_branch")
    )


def resume_deferred_lanes(deferred: DataFrame, options: ScanOptions) -> DataFrame:
    """Resume each deferred lane from its `page_offset`, splitting it if needed."""
    resumed_lane = (
        col("_lane")
        .withField("offset", col("page_offset"))
        .withField("size", expr("nvl(page_limit, _lane.size)"))
        .withField("split_at", expr("nvl2(page_limit, page_offset, _lane.split_at)"))
    )
    return _split_long_lanes(deferred.withColumn("_lane", resumed_lane), options)


def partition_lanes(lanes: DataFrame, workers: int) -> DataFrame:
    """Repartition lanes by worker, spreading out each chunk's lanes, and allocate the quotas."""
    has_quota = "_quota" in lanes.columns
    # Cap the task count at the quota, so that every task gets at least one call per window.
    n_tasks = (
        f"IF(_quota > 0, least(_quota, {workers}), {workers})" if has_quota else workers
    )
    lane_index = "nvl((_lane.offset - _lane.origin) DIV nullif(_lane.size, 0) % _lane.n_lanes, 0)"
    slot = f"pmod(hash(chunk_id) + {lane_index}, {n_tasks})"
    task_id = f"int(pmod(hash(_lane.account_id, api_name) + {slot}, {workers}))"
    assigned = lanes.withColumn("_task", expr(task_id))
    sort_key = col("chunk_id")
    if has_quota:
        allocated = allocate_quotas(assigned, ["_lane.account_id", "api_name"])
        assigned = allocated.withColumn(
            "_lane", col("_lane").withField("share", col("_share"))
        )
        # Interleave chunks with different quotas, so a task can use one while waiting on another.
        sort_key = xxhash64("chunk_id")
    chunk_index = get("_lane.turn", 1)
    partitioned = assigned.repartitionById(workers, "_task").sortWithinPartitions(
        chunk_index, sort_key
    )
    return partitioned.select(lanes.columns)
