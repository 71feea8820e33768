"""The jobs, one module per domain; each job takes a session and the folder of the tables."""
