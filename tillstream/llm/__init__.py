"""Preparation of text corpora for language-model training: tokens, languages, duplicates, private data, toxicity, shards."""
