"""Preparing text for language-model training: quality, deduplication,
decontamination, licences, tokens and vector search, as Spark jobs."""
