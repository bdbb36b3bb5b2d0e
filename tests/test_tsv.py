"""Tests for lossless TSV handling. The special characters in the test data are intentional."""

from itertools import product

import pytest
from tuneloom.sources.landing import land_archives, get_executor_file_system

SPECIAL_LEADING_CHARS = [chr(0xFEFF), chr(0xFFFF), "\0", '"', "\\", "#", " ", "\r"]
LISTENS = [
    *(
        tuple(f"{char}x{char}" if index == column else "plain" for index in range(6))
        for char, column in product(SPECIAL_LEADING_CHARS, range(6))
    ),
    *[(None,) * 6] * 2,
    (None, None, None, None, " ", None),
    ("user_id", "ts", "artist_id", "artist_name", "track_id", "track_name"),
]


def test_executor_paths_require_uri_scheme(spark, tmp_path):
    with pytest.raises(ValueError, match="scheme"):
        get_executor_file_system(str(tmp_path))
    land_archives(
        spark.sql("SELECT 1 AS archive_id, X'00' AS archive_bytes"), str(tmp_path)
    )
    assert (tmp_path / "archive_1.tar.gz").read_bytes() == b"\0"
