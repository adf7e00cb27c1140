"""Work folders on clusters."""

import pytest

from loomspark.session import require_shared


def test_local_folder_is_refused_on_a_cluster():
    require_shared("local[4]", "file:/tmp/warehouse")
    require_shared("yarn", "hdfs:///warehouse")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_shared("yarn", "file:/tmp/warehouse")
