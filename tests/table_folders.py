"""Folders of the tables that tests read."""

from __future__ import annotations

import os


def data(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
