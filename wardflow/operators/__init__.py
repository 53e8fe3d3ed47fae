"""DataFrame transformations designed to tolerate heavily skewed keys."""
