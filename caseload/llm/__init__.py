"""Operators that prepare text for language-model training, each on a DataFrame of documents."""
