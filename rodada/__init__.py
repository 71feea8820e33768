"""rodada: PySpark jobs for urban bike mobility data.

``functions`` holds column expressions, ``sources`` the typed readers,
``operators`` reusable DataFrame operators, ``plans`` the jobs (one module per
domain, each job a function of a session and a table folder) and
``streaming`` the Structured Streaming jobs over arriving files.
"""
