import pytest


@pytest.fixture(autouse=True)
def small_shuffles(few_partitions):
    """Use fewer shuffle partitions, since all test corpora in this directory are small."""
