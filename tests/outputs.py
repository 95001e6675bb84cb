"""Helpers for reading job outputs without Spark."""

import csv
from pathlib import Path


def list_part_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_single_csv(folder):
    """Return the header and data rows of the folder's single part file."""
    (path,) = list_part_files(folder)
    header, *rows = read_csv_rows(path)
    return ",".join(header), rows


def read_report(folder):
    """Parse the `Name: value` lines of the folder's single part file into a dict, in order."""
    (path,) = list_part_files(folder)
    return dict(line.split(": ") for line in path.read_text().splitlines())


def kept(output_dir, name):
    """Return the path of the artifact `name` saved by a full job. Expects a single run."""
    (path,) = Path(output_dir).glob(f"runs/*/{name}")
    return str(path)


def snapshot_folder(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
