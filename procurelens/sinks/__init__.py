"""Table writes: replace, append, load history."""
