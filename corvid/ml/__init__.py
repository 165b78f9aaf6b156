"""Distributed tree models over shell specimens: features, splits, MLlib trees, custom ensembles, metrics."""
