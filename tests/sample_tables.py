"""Where the sample table sets lie: in the folder that TEST_DATA_DIR names."""

from __future__ import annotations

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def tables(name: str) -> str:
    return f"{data_dir()}/{name}"
