"""Conversion model: encoding, boosted trees, evaluation, explanation and scoring."""
