"""Preparing text collections for language-model training: operators and the queries that apply them."""
