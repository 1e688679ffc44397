"""Test helpers: result comparison, small export builders and brute-force reference implementations."""
