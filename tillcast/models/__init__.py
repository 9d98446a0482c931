"""Seasonal price curve, gradient-boosted revenue model and linear models. Fitted models are stored as tables."""
