"""Operators that prepare text, page and vector corpora for training language models."""
