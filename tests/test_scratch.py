from pathlib import Path
from urllib.parse import urlparse

import pytest

from fleetlens.scratch import ScratchStorage


def test_replace_deletes_previous_files_and_drop_rejects_unowned_tables(spark):
    scratch = ScratchStorage(spark, "test")
    other_scratch = ScratchStorage(spark, "test")
    original_df = scratch.store(spark.range(3))
    files = [Path(urlparse(file).path) for file in original_df.inputFiles()]
    with pytest.raises(KeyError):
        other_scratch.drop(original_df)
    assert all(file.exists() for file in files)
    assert scratch.replace(original_df, original_df.filter("id > 0")).count() == 2
    assert not any(file.exists() for file in files)
