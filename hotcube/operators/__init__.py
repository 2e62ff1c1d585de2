"""DataFrame-to-DataFrame building blocks of the hot-spot analysis."""
