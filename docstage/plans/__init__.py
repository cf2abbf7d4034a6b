"""End-to-end jobs over whole tables; each takes (spark, folder, ...) and
returns a DataFrame."""
