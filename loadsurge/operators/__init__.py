"""DataFrame-in, DataFrame-out operators of the surge analytics."""
