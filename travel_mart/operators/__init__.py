"""DataFrame operators shared across jobs. All of them are resistant to key skew."""
