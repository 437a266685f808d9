"""Jobs that read named tables from a base folder and return a result DataFrame.

Each job takes ``(spark, base)``, where ``base`` holds one ``<table>.parquet`` per input table.
Jobs that store results write them under a fresh folder of the session's shared work folder
(``reelwise.session.run_dir``).  SQL constants beside a job state the same result in plain SQL
over tables of the same names; the tests run them in DuckDB.
"""
