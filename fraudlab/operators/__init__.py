"""DataFrame-level operators: windows, labelling, spatial joins, row identity, generation and checks."""
