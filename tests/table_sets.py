"""Where the tests find their tables."""

from __future__ import annotations

import os
from pathlib import Path


def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return Path(os.environ["TEST_DATA_DIR"])
