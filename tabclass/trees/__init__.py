"""Decision trees stored as node tables: training, routing, explanation and pruning."""
