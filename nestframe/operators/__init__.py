"""Schema-generic DataFrame operators: nesting, keyed roll-ups, division, ranking, integrity, graphs, sketches."""
