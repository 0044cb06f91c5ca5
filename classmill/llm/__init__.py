"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization, packing and search.

Unless documented otherwise, operators take a DataFrame with `doc_id` (bigint) and `text` columns, ignore all other
columns regardless of name, and treat null text as empty. No other part of the library depends on this package.
"""
