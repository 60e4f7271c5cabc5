"""Named queries over a folder of exported tables. Each is a function `(spark, folder) -> DataFrame`.

If a query's job writes output, the query runs that job in a scratch location and returns the output it reads back.
Where the result can be expressed in SQL, a `<NAME>_SQL` constant next to the query holds the DuckDB equivalent,
and the tests compare the two.
"""
