import pytest


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", "3")
