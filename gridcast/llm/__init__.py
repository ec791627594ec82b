"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or web pages:
toxicity scoring, secret scans, page text extraction, WARC archives,
near-duplicate groups, source mixing, quality scoring, repeated-text removal,
quality rules and benchmark decontamination. ``corpus_jobs`` applies them to
a folder of tables.
"""
