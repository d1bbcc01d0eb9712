"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, null IDs are valid and sort first, and empty
input produces empty output. Added columns overwrite input columns of the same name; all other
input columns are either passed through unchanged or not read.
"""
