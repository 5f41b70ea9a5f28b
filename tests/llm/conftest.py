import os

import pytest

from tests.support import NO_BROADCAST_CONF, force_full_sampling, settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def large_plans(spark):
    """Force small inputs through the shuffle joins and salted joins used for a large, skewed corpus."""
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "4"}
    ), force_full_sampling():
        yield
