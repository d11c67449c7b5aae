"""Column functions: strict JSON decoding and encoding, event times, stored amounts."""
