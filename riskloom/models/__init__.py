"""Boosted tree models: table serialisation, training, scoring and cross-validation."""
