"""Storage locations and commit protocols for intermediate results and persisted tables."""
