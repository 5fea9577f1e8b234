"""Preparation of text corpora for language-model training: filtering, deduplication,
scanning, mixing, tokenising, packing and archiving, as Spark jobs over a table of
documents."""
