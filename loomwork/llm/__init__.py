"""Preparing text for language models: quality rules, near-duplicate search,
web archives, secret and personal-data scans, scoring, mixing and packing.

Nothing else in the library imports this subpackage.
"""
