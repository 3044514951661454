"""Operators that clean and prepare text and embeddings for training language models."""
