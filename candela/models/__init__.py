"""Tree models for the direction of the next bar."""
