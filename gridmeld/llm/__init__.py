"""Training-data operators: deduplication, filtering, scoring and tokenization of text tables."""
