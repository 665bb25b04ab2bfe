"""Text corpus preparation for language model training: extraction, filtering, deduplication, packing and output.

The rest of the library does not depend on this package. ``cardsift.llm.jobs`` applies each operator to a data folder.
"""
