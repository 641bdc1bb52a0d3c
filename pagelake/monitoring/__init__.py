"""Monitoring reports for API pulls: retries, backoff, throughput, latency and duplicate rows."""
