"""Analyses beyond the marts: trends, rankings, retention and sketch-based estimates."""
