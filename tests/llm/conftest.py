from __future__ import annotations

import os

import pytest


@pytest.fixture()
def corpus(data_dir) -> str:
    """A folder with small corpus tables."""
    return os.path.join(data_dir, "sf0.001")
