"""Text preprocessing for language model training: filtering, deduplication, search, formatting and packing."""
