"""Models fitted to clean trips."""
