"""I/O for input tables, CSV files passed between stages and the shared scratch directory."""
