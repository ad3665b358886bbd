"""Exact joins, rankings, sessionization and graph algorithms that stay parallel under heavy key skew."""
