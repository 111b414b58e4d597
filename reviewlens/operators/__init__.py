"""DataFrame-in, DataFrame-out operators behind every review analysis."""
