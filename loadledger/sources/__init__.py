"""File readers and writers for plain datasets, the landing store and the declared input tables."""
