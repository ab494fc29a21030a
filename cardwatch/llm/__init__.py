"""Preparing text for training language models: cleaning, screening, counting and mixing documents."""
