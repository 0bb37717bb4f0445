"""Tests for Parquet targets registered by name in the Spark catalog."""

from datetime import datetime

import pytest
from loadwright.targets.catalog import build_catalog_name

ROW_SCHEMA = "k int, v string"


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "a__b", ""])
def test_build_catalog_name_rejects_invalid_identifiers(name):
    with pytest.raises(ValueError, match="cannot be part of a name"):
        build_catalog_name(name, "shop", "t")
