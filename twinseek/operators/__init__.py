"""Table-level operators: features, tags and candidates, scoring, top-k,
similarity joins, graph components, evaluation and diagnostics."""
