"""Distributed, resumable ingestion of paginated tabular APIs into typed Spark tables."""

import sys

from pyspark import cloudpickle

from pagelake.client import Client
from pagelake.protocol import Request, RetryPolicy, Service, ServiceError
from pagelake.session import get_session
from pagelake.sinks.export import export_csv
from pagelake.sinks.store import ChunkStore
from pagelake.sources.http import NO_PROXY, HttpService, token_from_environment
from pagelake.sources.options import ScanOptions
from pagelake.sources.scan import Scan, scan
from pagelake.sources.sync import sync_bars, synced_bars
from pagelake.storage.paths import scratch_scope
from pagelake.storage.tables import read_table

__version__ = "0.2.0"
__all__ = [
    "NO_PROXY",
    "ChunkStore",
    "Client",
    "HttpService",
    "Request",
    "RetryPolicy",
    "Scan",
    "ScanOptions",
    "Service",
    "ServiceError",
    "get_session",
    "read_table",
    "scan",
    "scratch_scope",
    "sync_bars",
    "synced_bars",
    "token_from_environment",
]

# Pickle the small amount of task-side Python by value, so executors don't need pagelake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
