"""Jobs composed from the operators; each takes (spark, folder of tables)."""
