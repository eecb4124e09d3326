"""Preparation of text corpora for training: cleaning, deduplication, scoring and tokenisation."""
