"""Property scores, their fact table and the recommendations derived from them."""
