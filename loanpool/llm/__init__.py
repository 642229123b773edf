"""Operators that clean, screen and encode text corpora for language-model training."""
