"""Training-data preparation: formatting, extraction, deduplication, scoring,
filtering, privacy and mixing of text corpora, as Spark jobs."""
