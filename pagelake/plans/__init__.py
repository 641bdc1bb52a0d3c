"""Build, validate and budget a download's chunks and requests before making any API calls."""
