"""Statistical models trained on product names and price histories."""
