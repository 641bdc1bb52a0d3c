"""Fetch chunks from a paginated service on executors and land every response in a table."""
