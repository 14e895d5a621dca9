"""DataFrame-to-DataFrame operators: keys, lookups, checks, sketches."""
