"""DataFrame operators that maintain parallelism under heavy key skew."""
