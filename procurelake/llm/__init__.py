"""Preparing text corpora for language-model training: each module holds one
operator over DataFrames, and ``jobs`` applies them to whole tables."""
