"""Preparation of language-model training data: cleaning, de-duplication and encoding."""
