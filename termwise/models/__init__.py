"""Spark MLlib models trained on student histories.

Trained models are saved under `output` and loaded from there for scoring. With `score_only`, the
model saved by an earlier run is used without retraining.
"""
