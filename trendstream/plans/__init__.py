"""Built-in queries over a directory of input tables, each a function of ``(spark, data_dir)``.

They show how to combine the operators, stores and streaming jobs using the default settings.
Queries that persist output write under ``out_dir`` (by default a new directory in the shared
scratch space) and return the data read back from it. Tables can be rewritten, text exports get a
numbered directory per run, and Avro datasets and the hashtag model require a new directory.
"""
