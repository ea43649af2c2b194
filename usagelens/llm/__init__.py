"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and the query that applies it
to a folder of corpus tables (documents, embeddings, pages, labels).
"""
