"""Histogram-based tree models, with capabilities that MLlib's trees lack.

:mod:`.boosting` supports early stopping on validation loss, multiclass boosting and leaf-wise growth.
:mod:`.cross_validation` does the same for many folds and candidates at once. :mod:`.forest` grows deep trees without
a pass over the data per level. Rows stay in their shards, and only histograms are sent over the network.
"""
