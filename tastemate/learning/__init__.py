"""Trained models that replace or refine the neighbour-based predictors."""
