"""Training-data preparation for language models: deduplication, decontamination, filtering,
scoring, chat formatting, packing, sharding and vector search over landed document tables."""
