"""Inputs and outputs: raw release tables, release CSV files, codebook sheets, file hashes."""

from rotapanel.sources.csv_release import read_release_files
from rotapanel.sources.files import file_fingerprints, folder_fingerprint, list_data_files
from rotapanel.sources.registry import release_file_paths
from rotapanel.sources.tables import read_release_tables, read_table

__all__ = [
    "file_fingerprints",
    "folder_fingerprint",
    "list_data_files",
    "read_release_files",
    "read_release_tables",
    "read_table",
    "release_file_paths",
]
