"""Readmission classifiers on Spark ML: feature encoding, learners and cross-validated hyperparameter search."""
