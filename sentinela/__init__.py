"""sentinela: Spark jobs for registers of adverse events after vaccination.

Read the register's extract (tables, ZIP archives, later delivery files),
clean its text, profile it, split it into entity tables, store them, and
compute yearly and surveillance reports, in batch or as a stream.
"""
