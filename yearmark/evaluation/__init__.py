"""Model and feature evaluation: holdout validation, cross-validation, hyperparameter search and feature selection."""
