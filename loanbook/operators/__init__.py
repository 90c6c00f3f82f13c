"""DataFrame-to-DataFrame lending operators."""
