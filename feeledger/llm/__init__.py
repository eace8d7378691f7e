"""Preparing text corpora for training: cleaning, de-duplication, scoring, packing and token output."""
