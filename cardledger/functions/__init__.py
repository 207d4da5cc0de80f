"""Column-level functions: periods, labels, parsing, category spellings, masking."""
