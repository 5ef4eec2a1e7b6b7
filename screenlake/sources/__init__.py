"""Readers and writers: stored tables, landed vendor files, staged CSVs, snapshot CSVs,
broker exports and watchlist files.  All external inputs are read with an explicit schema."""
