"""Jobs over the customer tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (one Parquet dataset per table, ``<data_dir>/<name>.parquet``)
with their declared schemas, runs the operators and returns a DataFrame.
Jobs that keep state across extracts write every state to a new location under
the session's checkpoint folder, so lineage stays short and a lost executor
never forces a replay of earlier loads.
"""
