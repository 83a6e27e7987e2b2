"""DataFrame transformations that do not read from input locations or write outputs."""
