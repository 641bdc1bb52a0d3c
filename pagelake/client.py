"""High-level client for one provider account, with automatic limit detection and caching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from pagelake.catalog import Schema
from pagelake.landing.decode import decode, decode_valid_pages
from pagelake.landing.items import to_rows
from pagelake.limits.store import open_store
from pagelake.plans.chunks import create_chunks, with_base_params
from pagelake.protocol import Service, ServiceError
from pagelake.sinks.download import NamingRule, OutputFolder, download
from pagelake.sources.options import ScanOptions
from pagelake.sources.probe import quota_probes, with_page_sizes, with_quotas
from pagelake.sources.scan import Scan, scan
from pagelake.storage.paths import scratch_path

Params = Mapping[str, object]
# Sets of parameters, or a DataFrame with `chunk_id`, `chunk_index` and `params`.
Chunks = Iterable[Params] | DataFrame

PREFETCH_SIZE = 5


class ChunkResult(NamedTuple):
    """A chunk's merged parameters, rows and row count. The last two are None if it failed."""

    params: dict[str, object]
    rows: DataFrame | None
    n_rows: int | None


class Client:
    """Fetches data from a service, probing each endpoint's limits on first use.

    Methods that fetch data accept any `ScanOptions` field as a per-call keyword override.
    Overriding `page_size` or `quota` also skips the probe for it. Parameters that are numbers,
    booleans or None are sent as JSON values of that type, and all others as strings.

    Args:
        spark: The Spark session to use.
        service: The service that handles requests, usually an `HttpService`.
        options: The default options for every scan.
        limits_path: Where detected limits are stored. By default they are scoped to this client.
        account_id: The account that the limits are stored under.
        detect_cap: Whether to use the endpoint's detected page cap instead of `options.page_size`.
        detect_quota: Whether to rate-limit by the detected quota instead of `options.quota`.
            Disable it for a provider without quotas, since that probe takes up to two minutes.
        probe_params: The parameters required in probe requests, keyed by endpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        service: Service,
        options: ScanOptions = ScanOptions(),
        limits_path: str | None = None,
        account_id: int = 0,
        detect_cap: bool = True,
        detect_quota: bool = True,
        probe_params: Mapping[str, Params] | None = None,
    ):
        self.spark = spark
        self.service = service
        self.options = options
        self.store = open_store(spark, limits_path or scratch_path(spark, "limits"))
        self.account_id = account_id
        self.detect_cap = detect_cap
        self.detect_quota = detect_quota
        self.probe_params = dict(probe_params or {})

    def get(
        self,
        api_name: str,
        fields: str = "",
        params: Params | None = None,
        schema: Schema | None = None,
        **options,
    ) -> DataFrame:
        """Fetch all rows for one request in source order, using `schema` or an inferred schema.

        If `max_pages` or single paging truncates the result, a warning says where it was cut off.
        """
        scan_result = self.scan(api_name, [params or {}], fields, **options)
        scan_result.warn_if_truncated()
        return _to_ordered_rows(scan_result.pages, schema or scan_result.infer_schema())

    def get_raw(
        self, api_name: str, fields: str = "", params: Params | None = None, **options
    ) -> DataFrame:
        """Fetch the pages for one request in order, as `fields` and `items` with variant cells."""
        scan_result = self.scan(api_name, [params or {}], fields, **options)
        scan_result.warn_if_truncated()
        pages = decode(scan_result.pages.orderBy("page_offset"), "variant")
        return pages.select("page_offset", "fields", "items", "has_more")

    def scan(
        self,
        api_name: str,
        chunks: Chunks,
        fields: str = "",
        base_params: Params | None = None,
        **options,
    ) -> Scan:
        """Fetch each chunk, with its own parameters overriding `base_params`."""
        chunks_df = self._with_limits(
            self._chunk_table(api_name, chunks, fields, base_params), options
        )
        return scan(chunks_df, self.service, replace(self.options, **options))

    def iterate(
        self,
        api_name: str,
        chunks: Iterable[Params],
        fields: str = "",
        base_params: Params | None = None,
        schema: Schema | None = None,
        read_ahead: int = PREFETCH_SIZE,
        ordered: bool = True,
        **options,
    ) -> Iterator[ChunkResult]:
        """Yield a result for each chunk of a possibly unbounded iterable.

        Chunks are consumed and fetched lazily, in batches of `read_ahead`. A failed chunk raises
        `ServiceError` when iteration reaches it, or is yielded without rows if `continue_on_error`
        is set. Without a `schema`, one is inferred separately for each batch.

        Rows are returned in source order. Callers that only count or join them can disable
        `ordered` to avoid a second scan and a shuffle of each chunk's pages.
        """
        if read_ahead < 1:
            raise ValueError("read_ahead must be at least 1")
        continue_on_error = replace(self.options, **options).continue_on_error
        read_rows = _to_ordered_rows if ordered else _to_unordered_rows
        chunk_iter, batch_start = map(dict, chunks), 0
        while batch := list(islice(chunk_iter, read_ahead)):
            batch_options = options | {"continue_on_error": True}
            scan_result = self.scan(
                api_name, batch, fields, base_params, **batch_options
            )
            batch_schema = schema or scan_result.infer_schema()
            outcomes = (
                scan_result.outcomes()
                .select("chunk_id", "n_rows", "truncated")
                .collect()
            )
            if any(outcome.truncated for outcome in outcomes):
                scan_result.warn_if_truncated()
            for index, n_rows, _ in sorted(outcomes):
                params = {**(base_params or {}), **batch[index]}
                chunk_filter = col("chunk_id") == index
                if n_rows is not None:
                    # Filter by index so the chunks in a batch share one lookup of their end offsets.
                    rows = read_rows(
                        scan_result.pages.filter(col("chunk_index") == index),
                        batch_schema,
                    )
                    yield ChunkResult(params, rows, n_rows)
                elif continue_on_error:
                    yield ChunkResult(params, None, None)
                else:
                    raise ServiceError(
                        batch_start + index,
                        *scan_result.failures.filter(chunk_filter).first()[1:],
                    )
            batch_start += len(batch)

    def download(
        self,
        api_name: str,
        chunks: Chunks,
        output_dir: str,
        fields: str = "",
        base_params: Params | None = None,
        schema: Schema | None = None,
        file_format: str = "csv",
        name: NamingRule | None = None,
        skip_existing: bool = True,
        **options,
    ) -> DataFrame:
        """Write each chunk to its own output in `output_dir` and return a report in chunk order."""
        folder = OutputFolder(self.spark, output_dir, schema, file_format)
        chunks_df = self._with_limits(
            self._chunk_table(api_name, chunks, fields, base_params), options
        )
        scan_options = replace(self.options, **options)
        return download(
            chunks_df, self.service, folder, scan_options, name, skip_existing
        )

    def limits(self, api_name: str) -> Row:
        """Return an endpoint's effective `page_size` and `quota`, probing them if necessary."""
        request = self._chunk_table(api_name, [{}], "", None)
        stored = self._with_limits(request, {}).first().asDict()
        effective = vars(self.options) | {
            key: value for key, value in stored.items() if value is not None
        }
        return Row(page_size=effective["page_size"], quota=effective["quota"])

    def forget_limits(self, api_name: str) -> None:
        """Delete an endpoint's stored limits, so that they are probed again on next use."""
        endpoint_filter = (col("account_id") == self.account_id) & (
            col("api_name") == api_name
        )
        for table in (self.store, quota_probes(self.store)):
            if table.exists():
                table.merge(table.read().filter(endpoint_filter), delete_if=lit(True))

    def redetect_limits(self, api_name: str) -> Row:
        """Discard an endpoint's stored limits and probe them again."""
        self.forget_limits(api_name)
        return self.limits(api_name)

    def _chunk_table(
        self, api_name: str, chunks: Chunks, fields: str, base_params: Params | None
    ) -> DataFrame:
        if not isinstance(chunks, DataFrame):
            chunks = create_chunks(self.spark, api_name, chunks)
        return with_base_params(chunks, base_params or {}).withColumns(
            {
                "account_id": lit(self.account_id).cast("long"),
                "api_name": lit(api_name),
                "fields": lit(fields),
            }
        )

    def _with_limits(
        self, chunks: DataFrame, options: Mapping[str, object]
    ) -> DataFrame:
        scan_options = replace(self.options, **options)
        if self.detect_quota and "quota" not in options:
            chunks = with_quotas(
                chunks, self.service, self.store, scan_options, self.probe_params
            )
        if (
            self.detect_cap
            and "page_size" not in options
            and scan_options.paging != "single"
        ):
            chunks = with_page_sizes(
                chunks, self.service, self.store, scan_options, self.probe_params
            )
        return chunks


def _to_ordered_rows(pages: DataFrame, schema: Schema) -> DataFrame:
    return _to_unordered_rows(pages.orderBy("page_offset"), schema)


def _to_unordered_rows(pages: DataFrame, schema: Schema) -> DataFrame:
    return to_rows(decode_valid_pages(pages), schema)
