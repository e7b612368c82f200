"""Plans: whole jobs composed from the operators (refresh, previews, reports)."""
