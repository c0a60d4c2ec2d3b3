"""DataFrame-to-DataFrame operators: pivots, paths, transitions, nodes, runs."""
