"""Text preprocessing for language model training: filtering, deduplication, redaction, mixing and tokenization."""
