"""Named jobs over a folder of tables; each is a function of (spark, tables_dir)."""
