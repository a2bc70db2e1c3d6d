"""Operators that turn raw text into training data: licence scans, byte-level
BPE, near- and exact-duplicate removal, chat formatting, quality rules,
language identification, secret scans, toxicity scores and sequence packing.

Nothing else in the library imports this subpackage.
"""
