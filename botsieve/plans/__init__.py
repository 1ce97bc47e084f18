"""End-to-end jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the request tables as
``<table>.parquet``. Jobs that write (reports, quarantines, registries) take
their output folder as an extra argument; see ``botsieve.plans.jobs``.
"""
