"""Fit, apply, save and load encoders and classifiers."""
