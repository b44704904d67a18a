"""DataFrame operators: graph structure, mutual friends, triangles, profiles, ages, events,
iterative graph algorithms and sketches. Each takes and returns DataFrames."""
