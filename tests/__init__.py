"""Tests for pagelake."""
