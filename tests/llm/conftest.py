"""Use fewer shuffle partitions, since the test corpora are tiny."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})
