"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the job that applies it
to a folder of tables: personal data, secrets, masked-language-model scores, repeated
passages, near duplicates, document quality, nearest neighbours, web archives, benchmark
contamination and word-level byte-pair encoding. Nothing else in the library imports
this package.
"""
