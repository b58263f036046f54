"""Predictions and scores for users, buyers and mediums."""
