"""Operators that turn raw text and embeddings into training data for language models."""
