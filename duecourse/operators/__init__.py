"""Reusable DataFrame operators that give exact results and handle skewed keys."""
