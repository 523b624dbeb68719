"""Preparation of text corpora for training: similarity, filtering, privacy, counting and mixing."""
