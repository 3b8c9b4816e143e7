"""Preparation of text corpora for training language models: filtering, near copies, personal data, mixing, tokens."""
