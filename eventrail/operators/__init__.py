"""DataFrame operators: routing, record identity, ordered scans, keyed state, expansion."""
