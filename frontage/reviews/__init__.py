"""Lexicon-based and model-based sentiment analysis of customer reviews."""
