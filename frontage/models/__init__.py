"""Training, tuning, evaluation and inference for the competitor success models."""
