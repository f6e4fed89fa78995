"""Prepare text corpora for language-model training.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``; web pages have
``page_id``, ``url`` and ``html``. Operators that compute per-row results read only these columns
and return the id plus their output columns. Operators that filter or rewrite a corpus preserve
its input columns. ``queries`` applies each operator to a directory of tables.
"""
