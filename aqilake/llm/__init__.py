"""Text-corpus operators: filtering, deduplication, decontamination and packing of training documents."""
