"""Test that warehouse refreshes and user erasure match a full rebuild and preserve row IDs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from starloom.plans.warehouse.upkeep import erase_users, warehouse_refresh


def test_erase_users_requires_source_copies(spark, tmp_path):
    with pytest.raises(ValueError, match="source copies"):
        erase_users(spark.sql("SELECT 1 AS user_id"), tmp_path)


def make_user_row(user_id: int) -> tuple:
    return user_id, 100 + user_id, None, None, None, None, None, None


def event(user_id: int, day: int = 1, payload: str = "1") -> tuple:
    return user_id, "login", datetime(2025, 1, day), payload, datetime(2025, 1, day)


def click(user_id: int, ad_id: str | None) -> tuple:
    return 100 + user_id, ad_id, None, None, datetime(2025, 1, 1), datetime(2025, 1, 1)
