"""Plans: the layered jobs (Bronze, Silver, quality, Gold) and one entry per query."""
