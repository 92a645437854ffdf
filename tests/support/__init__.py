"""Test table builders and simple, unoptimized reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
