"""Operators that clean, measure and pack text corpora for training language models."""
