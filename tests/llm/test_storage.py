import pytest
from pyarrow import fs

from nestframe.llm.storage import shared_store, store_uri


@pytest.mark.parametrize(
    "folder, uri",
    [
        ("s3a://bucket/a/b", "s3://bucket/a/b"), ("s3n://bucket/a", "s3://bucket/a"), ("s3://bucket/a", "s3://bucket/a"), ("gs://bucket/a", "gs://bucket/a"),
        ("hdfs://host:8020/a", "hdfs://host:8020/a"), ("abfss://box@store/a", "abfss://box@store/a"), ("dbfs:/a/b", "file:///dbfs/a/b"), ("file:/a/b", "file:///a/b"),
        ("file:///a/b", "file:///a/b"), ("/a/b", "/a/b"),
    ],
)
def test_folders_are_named_as_pyarrow_knows_them(folder, uri):
    assert store_uri(folder) == uri


@pytest.mark.parametrize("folder", ["/tmp/x", "file:/tmp/x", "file:///tmp/x"])
def test_local_folders_open(folder):
    store, path = shared_store(folder)
    assert isinstance(store, fs.LocalFileSystem) and path == "/tmp/x"
