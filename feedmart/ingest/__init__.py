"""Parse, flatten and merge JSON feeds into the four staging tables."""
