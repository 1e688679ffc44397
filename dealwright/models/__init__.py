"""Distributed model training, evaluation and explanation."""
