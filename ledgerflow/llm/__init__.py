"""Prepare text corpora for language-model training.

Operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Null text is always
treated as empty. Operators that add columns overwrite existing columns of the same name and preserve the
rest; other operators read only the columns they specify. `queries` runs each operator on a data folder.
"""
