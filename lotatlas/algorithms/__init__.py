"""Domain-independent distributed algorithms, each designed to tolerate key skew."""
