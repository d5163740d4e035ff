"""Business metrics computed from silver sales and dimension tables with one current row per key."""
