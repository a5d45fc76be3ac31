"""Distributed training and inference.

Every trainer reads ``features`` (an array of doubles), ``label`` and optionally ``weight``. Every model has a
``predict`` method that adds an ``output`` column: class probabilities for a classifier, or predicted values for a
regressor.
"""
