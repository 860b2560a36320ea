"""Deterministic generators for synthetic HR and real-estate tables of any size."""
