from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    """Return the path to the sample dataset with 1,000 documents."""
    return str(Path(sample_dir).with_name("sf0.01"))
