from unittest import mock

import pytest

from waybook.llm import binary_files


@pytest.mark.parametrize(
    "scheme, for_arrow", [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_open_file_maps_hadoop_scheme_to_arrow_scheme(scheme, for_arrow):
    with mock.patch.object(binary_files.fs, "FileSystem") as mock_filesystem:
        mock_filesystem.from_uri.return_value = mock.Mock(), "part-0"
        # The URI is a placeholder.
        binary_files.open_file(f"{scheme}://example/part-0")
    mock_filesystem.from_uri.assert_called_once_with(f"{for_arrow}://example/part-0")
