"""Prepare text for training language models: extract, score, deduplicate, redact, mix and tokenise it."""
