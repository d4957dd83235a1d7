"""Table-level operators: extraction, edge rules, graph views, one ranking round,
ordering, the edit feed and validation side outputs."""
