"""Jobs that load, clean, split, scale and profile the sample tables."""
