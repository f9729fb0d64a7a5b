"""Test suite and shared test helpers."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
