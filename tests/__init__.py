"""Test suite for the library. All messages, addresses and corrupt files are synthetic."""
