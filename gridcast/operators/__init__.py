"""DataFrame-to-DataFrame transforms of the weather jobs."""
