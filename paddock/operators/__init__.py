"""DataFrame-to-DataFrame transforms, grouped by subject."""
