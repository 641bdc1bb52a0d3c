"""Page caps and quotas: stored per account and endpoint, inferred from call logs, and audited."""
