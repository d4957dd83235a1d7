"""Column-level building blocks: dump patterns, trimming and rank arithmetic."""
