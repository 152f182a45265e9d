"""Operators that fit statistical models to produce estimates and predictions."""
