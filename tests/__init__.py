"""Tests of the jobs and operators against reference SQL and brute-force implementations."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
