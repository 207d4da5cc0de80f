"""DataFrame-to-DataFrame operators over card transactions."""
