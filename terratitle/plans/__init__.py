"""Reports built from the operators, and one ``(spark, tables_dir)`` job per query."""
