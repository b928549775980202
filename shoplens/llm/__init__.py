"""Text-corpus operators: filtering, deduplication, mixing and tokenising of documents."""
