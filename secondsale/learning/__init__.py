"""Feature selection, scaling, classifiers and cross-validation."""
