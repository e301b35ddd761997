"""End-to-end jobs composed from the operators; each query takes (spark, data folder)."""
