"""Preparation of text corpora: deduplication, decontamination, scoring, filtering and mixing of documents."""
