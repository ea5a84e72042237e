"""Training-data operators: deduplication, archives, token counts, quality, decontamination and packing."""
