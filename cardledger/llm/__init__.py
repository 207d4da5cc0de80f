"""Preparing text for language-model training: cleaning, de-duplication, tokenizing and scoring of document tables."""
