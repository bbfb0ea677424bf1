"""Prepare text corpora for language model training: filter, deduplicate, scan and tokenize."""
