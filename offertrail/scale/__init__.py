"""Utilities for handling data skew, where a hot key accounts for a large share of all rows."""
