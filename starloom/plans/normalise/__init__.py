"""Split the flat export into the eight normalised tables."""
