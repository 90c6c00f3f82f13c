"""Operators that prepare text for language-model training.

Each module holds one operator over a DataFrame of documents or web pages;
`jobs` has one runnable job per operator, taking (spark, source_dir).
"""
