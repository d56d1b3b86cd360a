"""Load the warehouse from the normalised tables and keep it in sync with them."""
