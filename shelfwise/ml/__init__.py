"""Modelling workflow: features, estimators, evaluation and the saved model bundle."""
