"""Preparing text corpora for training language models, at the scale of a cluster."""
