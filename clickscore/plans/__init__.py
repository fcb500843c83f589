"""Assembled plans: the feature table, cross-validation and scoring runs."""
