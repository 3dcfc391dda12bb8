"""Tests for the library. All requests, pages and tokens that they build are synthetic."""
