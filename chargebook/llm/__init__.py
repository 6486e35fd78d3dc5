"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns. Every operator processes the full text, treats
null text as empty and ignores columns it does not reference. Nothing else in the library imports
this package.
"""
