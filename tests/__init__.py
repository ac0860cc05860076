"""Tests for the rowsieve library."""
