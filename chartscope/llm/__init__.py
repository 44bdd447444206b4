"""Operators that prepare text, URLs and vectors for training large language models."""
