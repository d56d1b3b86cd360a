"""Customer data management: erasure, sampling and account linking."""
