"""Table I/O, warehouse layout and delivered-feed parsing."""
