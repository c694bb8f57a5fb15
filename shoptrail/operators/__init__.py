"""Reusable DataFrame operators, all designed to tolerate heavily skewed keys."""
