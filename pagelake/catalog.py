"""Declared schemas of the tables that the jobs read, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str

STOCK_SCHEMA = (
    "ts_code string, name string, industry string, area string, "
    "list_status string, list_date string"
)
BAR_SCHEMA = (
    "ts_code string, trade_date string, "
    "open double, high double, low double, close double, vol double"
)
BAR_CLOSE_SCHEMA = "ts_code string, trade_date string, close double, vol double"
BAR_KEY_SCHEMA = "ts_code string, trade_date string"
INDEX_WEIGHT_SCHEMA = (
    "index_code string, con_code string, trade_date string, weight double"
)
FUND_NAV_SCHEMA = (
    "ts_code string, nav_date string, unit_nav decimal(38,20), net_asset decimal(38,2)"
)
FACTOR_SCHEMA = (
    "ts_code string, trade_date string, up_days int, adj_factor double, halted boolean, "
    "grade string, bands array<int>, reserved string, serial_no decimal(20,0), "
    + ", ".join(f"factor_{number:02d} double" for number in range(1, 13))
)
ANNOUNCEMENT_SCHEMA = "ts_code string, ann_date string, title string, content string"
TRADE_CALENDAR_SCHEMA = "calendar_code string, cal_date string, is_open int"

# Schemas of the endpoints whose field types are known.
ENDPOINT_SCHEMAS = {
    "stock_basic": STOCK_SCHEMA,
    "daily": BAR_SCHEMA,
    "index_weight": INDEX_WEIGHT_SCHEMA,
    "fund_nav": FUND_NAV_SCHEMA,
    "stk_factor": FACTOR_SCHEMA,
    "company_notice": ANNOUNCEMENT_SCHEMA,
    "market_days": TRADE_CALENDAR_SCHEMA,
}

BAR_KEY = ["ts_code", "trade_date"]
BAR_NUMERIC_FIELDS = ["open", "high", "low", "close", "vol"]
BAR_FIELDS = BAR_KEY + BAR_NUMERIC_FIELDS

# Supported output formats for downloads.
FILE_FORMATS = ("csv", "parquet")

# Limits apply per account and endpoint.
ACCOUNT_API_KEY = ["account_id", "api_name"]

TABLE_SCHEMAS = {
    "stock_basic": STOCK_SCHEMA,
    "daily": f"row_id bigint, {BAR_SCHEMA}",
    "index_weight": f"row_id bigint, {INDEX_WEIGHT_SCHEMA}",
    "fund_nav": f"row_id bigint, {FUND_NAV_SCHEMA}",
    "stk_factor": f"row_id bigint, {FACTOR_SCHEMA}",
    "company_notice": f"row_id bigint, {ANNOUNCEMENT_SCHEMA}",
    "market_days": f"row_id bigint, {TRADE_CALENDAR_SCHEMA}",
    "pull_runs": (
        "run_id bigint, account_id bigint, api_name string, fields string, "
        "base_params map<string,string>, auto_paging boolean, concurrent boolean, max_pages int, "
        "limit_per_request bigint, detect_limit boolean, output_dir string, file_format string, "
        "skip_existing boolean, continue_on_error boolean, started_at timestamp"
    ),
    "chunks": (
        "chunk_id bigint, run_id bigint, chunk_index int, params map<string,string>, "
        "queued_at timestamp"
    ),
    "chunk_progress": "entry_id bigint, chunk_id bigint, stage string, logged_at timestamp",
    "responses": (
        "response_id bigint, chunk_id bigint, api_name string, page_offset bigint, "
        "page_limit bigint, attempt int, received_at timestamp, body string, error_text string"
    ),
    "request_log": (
        "call_id bigint, account_id bigint, api_name string, sent_at timestamp, purpose string, "
        "request_id bigint, attempt int, page_limit bigint, code int, msg string, n_rows int, "
        "has_more boolean, latency_ms int, body_bytes int"
    ),
    "api_limits": (
        "line_id bigint, account_id bigint, api_name string, limit_per_request bigint, "
        "rate_limit bigint, last_updated string"
    ),
    "limit_changes": (
        "change_id bigint, account_id bigint, api_name string, change_kind string, "
        "limit_per_request bigint, rate_limit bigint, changed_at timestamp"
    ),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def to_struct_type(schema: Schema) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
