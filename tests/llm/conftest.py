"""Force small corpora through the large-table code paths: shuffle joins and hot-key splitting."""

import pytest

from tests.support import session_settings


@pytest.fixture(scope="module", autouse=True)
def like_a_small_cluster(spark, cluster_like):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
