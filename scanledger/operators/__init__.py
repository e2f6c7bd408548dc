"""Domain-agnostic DataFrame operators that tolerate data skew."""
