-- Daily user scores in DuckDB.
SELECT "user", CAST(sum(uscore) AS BIGINT) AS uscore, bdp_day FROM scored GROUP BY bdp_day, "user"
