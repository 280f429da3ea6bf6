"""Domain-agnostic DataFrame transformations that preserve parallelism under heavy key skew."""
