"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: archives, deduplication, language
and quality decisions, secret and license scans, source mixing and tokens.
``plateia.llm.jobs`` applies them to the stored tables of a folder.
"""
