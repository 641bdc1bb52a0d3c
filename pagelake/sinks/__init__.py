"""Resumable downloads to named outputs or a packed store, run finalisation, and CSV exports."""
