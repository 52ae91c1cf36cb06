"""Ready-to-run jobs over a source database.

Each job takes a session and the source database's location (a folder of
``<table>.parquet`` files), reads the tables it needs, and returns its result
as a DataFrame.  Jobs that write (landing area, warehouse, state) do so in a
fresh folder below the cluster's shared folder (``spark.checkpoint.dir``).
Where a job's result can be stated in SQL, the module carries that SQL as a
constant named after what it computes; the tests compare the two.
"""
