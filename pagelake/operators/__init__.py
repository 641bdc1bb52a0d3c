"""DataFrame operators: request parameter filters, packing and skew-tolerant group operations."""
