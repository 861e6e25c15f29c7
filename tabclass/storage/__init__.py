"""Storage layer: scratch space, versioned outputs and incrementally loaded tables."""
