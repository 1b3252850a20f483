"""Text preprocessing for language-model training: filtering, deduplication, search and packing.

The rest of the library never imports this package. Its README describes the operators.
"""
