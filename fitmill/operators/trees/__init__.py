"""Regression trees: model structure, traversal, split finding and training."""
