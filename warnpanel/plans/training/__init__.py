"""Time-based train/test splitting, and model training, evaluation and comparison."""
