"""Operators for preparing text corpora for language-model training.

Each module takes and returns DataFrames: language identification, quality
rules, near-duplicate joins and fingerprints, personal data, licences, url
filters, tokenization, token files and sequence packing. Their Python tasks
import this package, so ship it to executors (for example with ``--py-files``).
"""
