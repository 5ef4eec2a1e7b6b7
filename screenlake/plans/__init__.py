"""Jobs and reports: compositions of the operators with readers and writers.

``reports`` runs read-only queries over a warehouse folder of Parquet tables;
``jobs`` holds the loads and extracts that append to stored tables or write files.
"""
