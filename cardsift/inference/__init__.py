"""Batch language model inference over the rows of a table."""
