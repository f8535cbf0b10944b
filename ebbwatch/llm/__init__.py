"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; `queries` applies them to a directory of tables. Documents have `doc_id`
and `text` columns, and vectors have `vec_id` and `embedding`. Nothing else in the library depends on this package.
"""
