"""Evaluation metrics for model scores and features."""
