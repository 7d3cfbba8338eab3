"""Operators that prepare text, web pages, conversations and vectors for language-model training."""
