"""Test data, assertion helpers, and row-by-row reference implementations of the library's logic."""
