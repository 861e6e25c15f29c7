"""DataFrame transformations for classification: select, encode, split, profile and evaluate."""
