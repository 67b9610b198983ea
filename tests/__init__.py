"""Tests for the orbitscreen library."""
