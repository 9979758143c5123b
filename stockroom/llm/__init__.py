"""Preparation of large text corpora: sharding, scans, de-duplication, extraction, filtering and mixing.

Every module takes DataFrames and returns DataFrames; ``jobs`` binds them to a folder of Parquet tables.
"""
